"""Find near-duplicate embeddings by querying every vector against the HNSW index of every shard."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.components import connected_components
from tablewright.llm.shard_search import SearchSettings, index_shard, link_shards
from tablewright.operators.joins import join_groups
from tablewright.runtime import materialize

# Maximum combined number of vector elements and graph links per shard. A task holds two shards in memory.
SHARD_VALUES = 2**22
# Shards with fewer vectors than this do not justify the overhead of a separate task.
SMALL_SHARD_VECTORS = 1_000
# Partitions per shard or shard pair, so that two of them rarely hash to the same task.
_SPREAD = 4


def find_similar_vectors(
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(),
    *,
    audit_every: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``(key, n_links, component_id, kept, exact_links)`` for every row; ``key`` must be an integer column.

    Rows are linked if the search finds that their double-precision cosine similarity is at least
    ``settings.threshold``. ``n_links`` counts directly linked rows, ``component_id`` is the smallest reachable id,
    and the row with that id is marked ``kept``. Rows whose id is divisible by ``audit_every`` are also compared with
    all rows by brute force. This tunes the beam width and gives the ``exact_links`` used by :func:`audited_recall`.

    Identical vectors are indexed once and shards are assigned by hash, so heavy duplication causes no task skew.
    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor are vectors
    of different dimensions. Rows with the same id belong to the same component. A row with a null id is excluded
    from the search, has no component and is kept. Other columns are ignored.
    """
    is_float32 = vectors.select(col(vector)).dtypes[0][1] == "array<float>"
    values = col(vector) if is_float32 else col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col(key).isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    )
    rows = vectors.select(
        col(key).cast("long").alias("id"), F.when(is_valid, values).alias("vector")
    )
    rows = rows.withColumn("audited", F.col("id") % audit_every == 0)
    unique_vectors = materialize(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.bool_or("audited").alias("audited"),
        )
        .withColumns(
            {"hash": F.xxhash64("vector"), "vector_no": F.monotonically_increasing_id()}
        )
    )
    links = materialize(_search_all_shards(unique_vectors, settings))

    link_counts = links.groupBy("vector_no").agg(
        F.sum("n_links").alias("found"), F.sum("exact_links").alias("exact")
    )
    linked_vectors = unique_vectors.join(link_counts, "vector_no", "left").where(
        "copies > 1 or found is not null"
    )
    vector_stats = linked_vectors.selectExpr(
        "vector", "id as first_id", "copies", "found", "exact"
    )
    row_stats = materialize(
        join_groups(rows, vector_stats, ["vector"], size="copies").drop("vector")
    )
    edges = links.select("id", "linked_id").union(row_stats.select("id", "first_id"))
    components = connected_components(edges, "id", "linked_id").withColumnRenamed(
        "node", "id"
    )
    result = join_groups(row_stats, components, ["id"]).selectExpr(
        "id",
        "coalesce(copies - 1, 0) + coalesce(found, 0) as n_links",
        "coalesce(component, id) as component_id",
        "component is null as kept",
        "if(audited, coalesce(copies - 1, 0) + coalesce(exact, 0), null) as exact_links",
    )
    return result.withColumnRenamed("id", key)


def audited_recall(result: DataFrame) -> float:
    """Return the mean link recall over the audited rows of a :func:`find_similar_vectors` result."""
    return (
        result.where("exact_links > 0")
        .selectExpr("coalesce(avg(n_links / exact_links), 1)")
        .first()[0]
    )


def _search_all_shards(
    unique_vectors: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Build each shard's index once, then replicate it to search every pair of shards."""
    n_shards = _shard_count(unique_vectors, settings)
    sharded = unique_vectors.withColumns(
        {"length": F.size("vector"), "shard": F.pmod("hash", n_shards)}
    )
    indexed = (
        sharded.repartition(_SPREAD * n_shards, "length", "shard")
        .groupBy("length", "shard")
        .applyInArrow(
            lambda shard: index_shard(shard, settings),
            f"{sharded.schema.toNullable().toDDL()}, node bigint, links array<int>, clump bigint, beam bigint",
        )
    )
    paired = indexed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    return (
        paired.withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        .repartition(_SPREAD * math.comb(n_shards + 1, 2), "length", "low", "high")
        .groupBy("length", "low", "high")
        .applyInArrow(
            lambda pair: link_shards(pair, settings),
            "vector_no bigint, id bigint, linked_id bigint, n_links bigint, exact_links bigint",
        )
    )


def _shard_count(unique_vectors: DataFrame, settings: SearchSettings) -> int:
    """Return the fewest shards that fit in memory and whose pairs use all cores, as each costs a query per vector."""
    n_vectors, n_values = unique_vectors.selectExpr(
        "count(*)", f"coalesce(sum(size(vector) + {2 * settings.degree}), 0)"
    ).first()
    shards_for_parallelism = math.ceil(
        math.sqrt(2 * unique_vectors.sparkSession.sparkContext.defaultParallelism)
    )
    return max(
        math.ceil(n_values / SHARD_VALUES),
        min(shards_for_parallelism, n_vectors // SMALL_SHARD_VECTORS),
        1,
    )
