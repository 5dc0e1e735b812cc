"""Exact self-join of documents on the Jaccard similarity of their word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes (their first
few shingles). Sets with the same prefix and size form a group, so the filters run once per group.

1. Deduplicate documents with identical sets, and prune sets with too many unique shingles (found in no other set).
2. Count and sort the shingles of the remaining sets to compute prefixes and groups.
3. Keep one representative per template, i.e. the sets of equal size that differ only in unique shingles.
4. Partition each family of likely similar sets into blocks of bounded size.
5. Send each group to probe the blocks that contain one of its prefix shingles, in batches of bounded size.
6. Join one block with one probe batch (a tile) per task, returning a row per set, never one per pair.

Counting links requires all pairs in a family of near-duplicates. Deduplication needs only components, so it first
connects each large family with linear work, and then skips comparisons between sets that are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.components import connected_components
from tablewright.llm.prefix_groups import link_tile
from tablewright.llm.rows import packed, unpack_columns
from tablewright.llm.shingles import shingle_set
from tablewright.operators.joins import join_groups, with_group_aggregates
from tablewright.runtime import SizedTable, materialize, materialize_with_size

# A set's weight is its shared shingle count plus this overhead, so a weight limit also bounds the number of sets.
SET_WEIGHT = 256
# Families are split into blocks of weight at most HEAVY_BLOCK, and down to LIGHT_BLOCK for parallelism.
LIGHT_BLOCK, HEAVY_BLOCK = 2**15, 2**20
# Above this weight, connecting a family first is cheaper than comparing all pairs of its blocks.
LARGE_FAMILY = 8 * HEAVY_BLOCK

_TILE_FIELDS = (
    "host",
    "set_id",
    "id",
    "copies",
    "size",
    "shared",
    "prefix_length",
    "group",
    "connected",
)
_SUFFIX_SQL = "slice(shared, prefix_length, size(shared))"


def find_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, n_links)`` for every row.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity greater than or
    equal to ``threshold``. There are no false negatives; shingles are compared by 64-bit hashes. ``component_id``
    is the smallest id in the connected component, and ``n_links`` counts directly linked rows.

    Null texts and texts without words are never linked. Duplicate rows link to each other, and rows with the same id
    share a component. A row with a null id is excluded from the join and has no component. Other columns are ignored.
    """
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    return _self_join(texts, threshold, width, _find_all_links).withColumnRenamed(
        "id", key
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component, with all its columns.

    Linked rows with the same id and text are deduplicated. Rows with a null id or no words are all kept.
    """
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    components = _self_join(
        texts, threshold, width, _find_spanning_links
    ).withColumnRenamed("id", "doc_id")
    linked_ids = (
        components.where("n_links > 0").groupBy("doc_id", "component_id").count()
    )
    duplicates = materialize_with_size(
        linked_ids.where("doc_id != component_id or count > 1")
    )
    rows = packed(documents, doc_id=col(key))
    unique_rows = join_groups(rows, duplicates, ["doc_id"], "left_anti", size="count")
    repeated_ids = duplicates.rows.where("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unpack_columns(unique_rows)
    repeated_rows = join_groups(
        rows, repeated_ids, ["doc_id"], "left_semi", size="count"
    )
    return unpack_columns(unique_rows).union(
        unpack_columns(repeated_rows).dropDuplicates([key, text])
    )


def _self_join(
    texts: DataFrame,
    threshold: float,
    width: int,
    find_links: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    """Compute :func:`find_near_duplicates` for ``(id, text)``; ``n_links`` counts the links from ``find_links``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    members = materialize(_build_shingle_sets(texts, width, 0).drop("shingles"))
    sets = materialize(
        members.where("id is not null and size > 0")
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    with _eager_shuffle_cleanup(texts.sparkSession):
        candidates = materialize(_filter_candidate_sets(sets, texts, width, similarity))
        grouped = materialize(_group_by_prefix(candidates, texts, width, similarity))
        templates = materialize_with_size(_summarise_templates(grouped))
        blocks = materialize(
            _assign_blocks(_with_families(_deduplicate_by_template(grouped, templates)))
        )
    links = find_links(blocks, similarity)
    template_links = materialize(
        _expand_template_links(grouped, templates.rows, links, similarity)
    )
    return _assign_document_components(members, sets, links.unionByName(template_links))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a table's shuffle files once it is materialized, rather than at a later garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float
) -> DataFrame:
    return texts.select(
        "id", shingle_set("text", width, sample_fraction).alias("set")
    ).select("id", "set.*")


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Prune the sets whose prefix provably contains only shingles that no other set has.

    A set can be pruned if more than ``1 - similarity`` of its shingles are unique. Sampling 1.5 times that fraction
    of the hash range, across all documents, proves this for most non-duplicate texts and avoids shuffling the
    remaining shingles. Inconclusive sets are kept, so this step cannot lose a link.
    """
    sampled = _build_shingle_sets(
        texts.where("id is not null"), width, float(1.5 * (1 - similarity))
    )
    unique_counts = (
        sampled.select(
            "id",
            F.xxhash64("digest").alias("owner"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.min("id").alias("id"),
            F.min("owner").alias("owner"),
            F.max("owner").alias("other"),
        )
        .where("owner = other")
        .groupBy("id", "owner")
        .agg(F.count("*").alias("own"))
    )
    with_counts = sets.withColumn("owner", F.xxhash64("digest")).join(
        unique_counts, ["id", "owner"], "left"
    )
    is_candidate_sql = f"(size - coalesce(own, 0)) * {similarity.denominator} >= size * {similarity.numerator}"
    return with_counts.where(is_candidate_sql).select(sets.columns)


def _group_by_prefix(
    sets: DataFrame, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Add each set's ``shared`` shingles (rarest first), its ``prefix_length`` within them and its ``group``.

    Shingles unique to one set sort first and match nothing, so only their count is kept. Sets with the same size
    and shared shingles get the same ``template``, a 128-bit hash.
    """
    candidate_texts = join_groups(
        texts,
        sets.groupBy("id").agg(F.sum("copies").alias("n")),
        ["id"],
        "left_semi",
        size="n",
    )
    distinct_sets = (
        _build_shingle_sets(candidate_texts, width, 1)
        .select("digest", "shingles")
        .dropDuplicates(["digest"])
    )
    set_shingles = materialize(
        distinct_sets.join(sets, "digest").select("set_id", "shingles")
    )
    postings = set_shingles.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").count().where("count > 1")
    sorted_shingles = (
        join_groups(postings, shingle_counts, ["shingle"], "inner", size="count")
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, shingle))).shingle as shared")
        )
    )
    min_overlap_sql = f"(size * {similarity.numerator} + {similarity.denominator - 1}) div {similarity.denominator}"
    return (
        sorted_shingles.join(sets.drop("digest"), "set_id")
        .withColumn(
            "prefix_length", F.expr(f"int(size(shared) - {min_overlap_sql} + 1)")
        )
        .where("prefix_length > 0")
        .withColumn("group", F.expr("xxhash64(size, slice(shared, 1, prefix_length))"))
        .withColumn(
            "template",
            F.expr(
                "struct(xxhash64(size, shared) as high, xxhash64(-size, shared) as low)"
            ),
        )
    )


def _summarise_templates(sets: DataFrame) -> DataFrame:
    """Return each multi-set template's representative (``stand_in``), set count (``twins``) and document count."""
    return (
        sets.groupBy("template")
        .agg(
            F.min(F.struct("id", "set_id")).alias("stand_in"),
            F.count("*").alias("twins"),
            F.sum("copies").alias("documents"),
        )
        .where("twins > 1")
    )


def _deduplicate_by_template(sets: DataFrame, templates: SizedTable) -> DataFrame:
    """Keep one set per template, with the total document count. A template's sets overlap any other set equally."""
    return (
        join_groups(sets, templates, ["template"], size="twins")
        .where("stand_in is null or set_id = stand_in.set_id")
        .withColumn("copies", F.coalesce("documents", "copies"))
        .drop(*templates.rows.columns)
    )


def _expand_template_links(
    sets: DataFrame, templates: DataFrame, links: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the links that template deduplication left out of ``links``.

    Each set inherits its representative's links, and links to either all or none of the other sets in its template.
    """
    is_similar_sql = f"size(shared) * {similarity.denominator} >= (2 * size - size(shared)) * {similarity.numerator}"
    members = sets.selectExpr(
        "template", "set_id", "id", "copies", f"{is_similar_sql} as alike"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("outside"))
    template_stats = templates.join(
        link_counts, F.expr("stand_in.set_id = set_id"), "left"
    ).drop("set_id")
    n_links_sql = "if(alike, documents - copies, 0) + if(set_id = stand_in.set_id, 0, coalesce(outside, 0))"
    member_stats = join_groups(
        members, template_stats, ["template"], "inner", size="twins"
    )
    return member_stats.selectExpr(
        "set_id", "id", "stand_in.id as linked_id", f"{n_links_sql} as n_links"
    ).where("n_links > 0")


def _with_families(sets: DataFrame) -> DataFrame:
    """Assign a ``family`` by minimum suffix hash. Near-duplicates usually share one, but members need not be linked."""
    return sets.withColumns(
        {
            "family": F.array_min(F.expr(_SUFFIX_SQL)),
            "connected": F.lit(False),
            "weight": F.size("shared") + SET_WEIGHT,
        }
    )


def _assign_blocks(families: DataFrame) -> DataFrame:
    """Assign each set a ``block`` that sorts by family weight. The assignment affects performance, not the result.

    Each pair of a family's blocks becomes a task, so large families are split enough to use every shuffle partition.
    """
    with_totals = with_group_aggregates(
        families, ["family"], {"total": F.sum("weight")}
    )
    target_blocks = math.isqrt(
        2 * int(families.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_blocks = F.expr(
        f"greatest(ceil(total / {HEAVY_BLOCK}), least(ceil(total / {LIGHT_BLOCK}), {target_blocks}))"
    )
    block = F.struct(
        "total", "family", F.pmod(F.xxhash64("set_id"), n_blocks).alias("part")
    )
    capacity = F.greatest(F.col("total") / n_blocks, F.lit(LIGHT_BLOCK))
    return with_totals.withColumns({"block": block, "capacity": capacity}).drop(
        "total", "family"
    )


def _find_all_links(blocks: DataFrame, similarity: Fraction) -> DataFrame:
    return _find_tile_links(_build_tiles(blocks), similarity)


def _find_spanning_links(blocks: DataFrame, similarity: Fraction) -> DataFrame:
    """Return a subset of links that preserves the components, with at least one link for every set that has any.

    Each set in a large family is first compared with a few others, and each large component found this way becomes
    its own ``connected`` family. All other pairs are compared as usual, so links are only skipped within a component.
    """
    if blocks.where(F.col("block.total") > LARGE_FAMILY).isEmpty():
        return _find_all_links(blocks, similarity)
    initial_links = _find_tile_links(_build_spanning_tiles(blocks), similarity)
    components = connected_components(
        initial_links, "id", "linked_id"
    ).withColumnRenamed("node", "id")
    linked_sets = join_groups(
        initial_links.select("set_id", "id").distinct(), components, ["id"]
    )
    weights = linked_sets.join(blocks.select("set_id", "weight"), "set_id")
    members = materialize_with_size(
        weights.selectExpr("set_id", "coalesce(component, id) as component", "weight")
    )
    large_components = with_group_aggregates(
        members, ["component"], {"bulk": F.sum("weight")}
    ).where(F.col("bulk") > HEAVY_BLOCK)
    families = join_groups(
        blocks,
        large_components.select("set_id", F.xxhash64("component").alias("family")),
        ["set_id"],
    )
    family_columns = {
        "connected": F.isnotnull("family"),
        "family": F.coalesce("family", "block.family"),
    }
    return initial_links.union(
        _find_all_links(
            materialize(_assign_blocks(families.withColumns(family_columns))),
            similarity,
        )
    )


def _find_tile_links(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    id_type = tiles.schema["id"].dataType.simpleString()
    schema = f"set_id bigint, id {id_type}, linked_id {id_type}, n_links bigint"
    return materialize(
        tiles.groupBy("host", "turn").applyInArrow(
            lambda tile: link_tile(tile, similarity), schema
        )
    )


def _build_spanning_tiles(sets: DataFrame) -> DataFrame:
    """Arrange each large family as a binary tree of small blocks, in which each block is probed by its two children.

    Each set also joins the family of its maximum suffix hash, to catch near-duplicates that lack the minimum.
    """
    family_keys = F.array_distinct(
        F.array("block.family", F.array_max(F.expr(_SUFFIX_SQL)))
    )
    with_totals = with_group_aggregates(
        sets.withColumn("family", F.explode(family_keys)),
        ["family"],
        {"total": F.sum("weight")},
    )
    block_index = F.pmod(
        F.xxhash64("set_id", "family"), F.ceil(F.col("total") / LIGHT_BLOCK)
    )
    partitioned = with_totals.where(F.col("total") > LARGE_FAMILY).withColumn(
        "part", block_index
    )
    build_side = partitioned.withColumn("host", F.expr("struct(family, part)"))
    probe_side = partitioned.where("part > 0").withColumn(
        "host", F.expr("struct(family, (part - 1) div 2 as part)")
    )
    return probe_side.selectExpr(*_TILE_FIELDS, "true as visitor", "0 as turn").union(
        build_side.selectExpr(*_TILE_FIELDS, "false", "0")
    )


def _find_candidate_blocks(sets: DataFrame) -> DataFrame:
    """Return ``(block, group, hosts)``, where ``hosts`` lists the later blocks sharing a prefix shingle with the group.

    Blocks of the same ``connected`` family do not probe each other.
    """

    def should_probe(other: Column) -> Column:
        return (other > F.col("block")) & ~(
            F.col("connected") & (other["family"] == F.col("block.family"))
        )

    groups = sets.selectExpr(
        "block", "connected", "group", "slice(shared, 1, prefix_length) as prefix"
    ).distinct()
    postings = groups.select(
        "block", "connected", "group", F.explode("prefix").alias("shingle")
    )
    inverted_index = postings.groupBy("shingle").agg(
        F.collect_set("block").alias("blocks"), F.count("*").alias("n")
    )
    cross_block_shingles = inverted_index.where("size(blocks) > 1").withColumn(
        "last", F.array_max("blocks")
    )
    return (
        join_groups(postings, cross_block_shingles, ["shingle"], "inner", size="n")
        .where(should_probe(F.col("last")))
        .withColumn("later", F.filter("blocks", should_probe))
        .groupBy("block", "group")
        .agg(F.expr("array_distinct(flatten(collect_set(later))) as hosts"))
    )


def _build_tiles(sets: DataFrame) -> DataFrame:
    """Build each ``(host, turn)`` tile from all rows of the host block and a probe batch of about the same weight."""
    probe_rows = join_groups(
        sets, _find_candidate_blocks(sets), ["block", "group"], "inner"
    ).withColumn("host", F.explode("hosts"))
    build_rows = sets.withColumn("host", F.col("block"))
    skewed_blocks = materialize_with_size(
        probe_rows.groupBy("host")
        .agg(F.sum("weight").alias("arriving"))
        .join(build_rows.select("host", "capacity").distinct(), "host")
        .selectExpr("host", "ceil(arriving / capacity) as turns")
        .where("turns > 1")
    )
    probe_side, build_side = (
        join_groups(rows, skewed_blocks, ["host"], size="turns")
        for rows in (probe_rows, build_rows)
    )
    salt_sql = "pmod(hash(set_id), coalesce(turns, 1))"
    all_salts_sql = "explode(sequence(0, coalesce(turns, 1) - 1))"
    return probe_side.selectExpr(
        *_TILE_FIELDS, "true as visitor", f"{salt_sql} as turn"
    ).union(build_side.selectExpr(*_TILE_FIELDS, "false", all_salts_sql))


def _assign_document_components(
    members: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate each set's links to its documents and compute their connected components."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = (
        sets.join(link_counts, "set_id", "left")
        .selectExpr(
            "digest",
            "id as first_id",
            "copies",
            "copies - 1 + coalesce(n_links, 0) as n_links",
        )
        .where("n_links > 0")
    )
    rows = join_groups(members, linked_sets, ["digest"], size="copies")
    edges = links.select("id", "linked_id").union(rows.select("id", "first_id"))
    components = connected_components(edges, "id", "linked_id").withColumnRenamed(
        "node", "id"
    )
    return join_groups(rows, components, ["id"]).selectExpr(
        "id",
        "size as n_shingles",
        "coalesce(component, id) as component_id",
        "if(id is null, 0, coalesce(n_links, 0)) as n_links",
    )
