"""Finding and removing passages of test benchmarks in training documents, with built-in functions only.

A word is a run of digits, ASCII letters and characters beyond ASCII, with A-Z lower-cased. A window is a run of
consecutive words of a benchmark item; an item that is too short for one, but has words, is a window as a whole.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.rows import packed, unpack_columns
from tablewright.operators.joins import join_groups
from tablewright.runtime import materialize, materialize_with_size

WINDOW_WORDS = 10
# The most hashes in one broadcast, eight bytes each. A larger set is split, and the documents are scanned per part.
MAX_BROADCAST_HASHES = 8_000_000

# Java tests single characters against a bit set but ranges one by one, which here is ten times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_GAP = f"[{_SEPARATORS}]"
_WORD = f"[^{_SEPARATORS}]+"


def benchmark_windows(
    benchmark: DataFrame, window_words: int, item_key: str, item_text: str
) -> DataFrame:
    """``(window, items)``: every distinct window as an array of words, with the ids of the items that hold it."""
    items = benchmark.select(
        col(item_key).alias("item"), _tokenize(col(item_text)).alias("words")
    )
    last_start = F.greatest(F.size("words") - (window_words - 1), F.lit(1))
    starts = items.where("size(words) > 0").withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    windows = starts.select(
        F.slice("words", "start", window_words).alias("window"), "item"
    )
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Every document with ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` added.

    A word is hit if it lies in any occurrence of a window. ``hit_spans`` lists the runs of such words as
    ``(start, end)``, counted from 0 with the end excluded, and ``item_ids`` the sorted items whose windows occur.

    The hash at every word position is looked up in a broadcast set, and only the positions found there leave the
    scan, to be compared word by word. Null and empty texts have no words. Each row is judged by its own text,
    whether its id is null or repeated. An item without an id hits words but is not listed. Other columns are
    kept, except that the added ones replace any of the same name.
    """
    n_words = F.zeroifnull(F.regexp_count(col(text), F.lit(_WORD))).cast("long")
    rows = packed(
        documents,
        id=col(key),
        text_hash=F.xxhash64(col(text)),
        words=_tokenize(col(text)),
        n_words=n_words,
    )
    windows = materialize_with_size(
        benchmark_windows(benchmark, window_words, item_key, item_text)
    )
    suspects = _find_candidate_matches(
        rows.select("id", "text_hash", "words"), windows.rows
    )
    hits = _aggregate_document_hits(join_groups(suspects, windows, ["window"], "inner"))
    results = {
        "n_words": F.col("n_words"),
        "n_hit": F.expr(
            "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)"
        ),
        "hit_spans": F.coalesce("spans", F.array()),
        "item_ids": F.coalesce("items", F.array()),
    }
    return unpack_columns(join_groups(rows, hits, ["id", "text_hash"]), results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: str | int
) -> DataFrame:
    """The rows in which :func:`find_contamination`, given the same options, hits no word. They are unchanged."""
    return unpack_columns(
        _find_packed_contamination(documents, benchmark, **options).where("n_hit = 0")
    )


def cut_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int
) -> DataFrame:
    """Every row without the words that :func:`find_contamination` hits, nor what parts each from the next word.

    The rest keeps its case and punctuation, and a text without hits is unchanged.
    """
    found = _find_packed_contamination(documents, benchmark, text=text, **options)
    # The first piece is whatever precedes the first word, so word number n is piece number n + 1.
    pieces = F.regexp_extract_all(
        F.concat(F.lit(" "), "text"), F.lit(f"^{_GAP}+|{_WORD}{_GAP}*"), 0
    )
    clean = """transform(
        array_except(sequence(0, size(pieces) - 1), flatten(transform(hit_spans, s -> sequence(s.start + 1, s.end)))),
        piece -> pieces[piece])"""
    cut = F.expr(f"if(n_hit > 0, substring(array_join({clean}, ''), 2), text)")
    return unpack_columns(
        found.withColumn("pieces", F.when(F.col("n_hit") > 0, pieces)), {text: cut}
    )


def _find_packed_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options: str | int,
) -> DataFrame:
    return find_contamination(
        packed(documents, doc_id=col(key), text=col(text)), benchmark, **options
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD),
        0,
    )


def _find_candidate_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(id, text_hash, start, window)`` wherever a run of words has the hash of a benchmark window."""
    count, lengths = windows.agg(F.count("*"), F.collect_set(F.size("window"))).first()
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    parts = max(math.ceil(count / MAX_BROADCAST_HASHES), 1)
    scans = [
        materialize(
            _scan_window_hashes(
                documents, hashes.where(F.pmod("hash", parts) == part), lengths or [1]
            )
        )
        for part in range(parts)
    ]
    return reduce(DataFrame.union, scans)


def _scan_window_hashes(
    documents: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """One generated loop over positions and window lengths, which copies nothing until a hash is found."""
    # A plain explode would make the optimiser split each text twice more, only to filter out the empty ones.
    positions = documents.select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    runs = positions.withColumn("length", F.explode(F.lit(sorted(lengths)))).where(
        "start + length <= size(words)"
    )
    window = F.expr("slice(words, start + 1, length)")
    found = runs.join(
        F.broadcast(hashes), F.xxhash64(window) == F.col("hash"), "left_semi"
    )
    return found.select("id", "text_hash", "start", window.alias("window"))


def _aggregate_document_hits(hits: DataFrame) -> DataFrame:
    """``(id, text_hash, items, spans)``, from the set of each document's word positions that lie in a hit."""
    gathered = hits.groupBy("id", "text_hash").agg(
        F.expr(
            "collect_set(struct(start, start + size(window) - 1 as last)) as occurrences"
        ),
        F.expr("sort_array(array_distinct(flatten(collect_set(items)))) as items"),
    )
    covered = "sort_array(array_distinct(flatten(transform(occurrences, hit -> sequence(hit.start, hit.last)))))"
    words = gathered.withColumn("words", F.expr(covered)).withColumn(
        "next", F.expr("transform(words, w -> w + 1)")
    )
    edges = words.withColumns(
        {
            "start": F.array_except("words", "next"),
            "end": F.array_except("next", "words"),
        }
    )
    return edges.select(
        "id", "text_hash", "items", F.arrays_zip("start", "end").alias("spans")
    )
