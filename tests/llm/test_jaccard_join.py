"""Compare the grouped prefix-filter join with brute-force all-pairs Jaccard similarity."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tablewright.llm import jaccard_join
from tablewright.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tablewright.llm.prefix_groups import link_tile
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    reference_components,
    table,
    words,
)
from tests.support import records


def brute_force_jaccard(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5), width: int = 5
) -> Counter:
    token_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in token_lists
    ]
    valid_indices = [
        idx
        for idx, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[idx]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(valid_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = reference_components(
        {row[0] for row in rows} - {None}, ((rows[a][0], rows[b][0]) for a, b in edges)
    )
    degrees = Counter(idx for edge in edges for idx in edge)
    return Counter(
        (doc_id, len(shingle_sets[idx]), components.get(doc_id), degrees[idx])
        for idx, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate loose and tight near-duplicate clusters, sliding windows, exact duplicates, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster_size, length in ((120, 60), (30, 200), (8, 25), (2, 90), (2, 90)):
        base_tokens = words(rng, length)
        for _ in range(cluster_size):
            variant = list(base_tokens)
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randrange(2)] = words(
                    rng, rng.randrange(2), vocabulary=3
                )
            texts.append(variant)
    long_text = words(rng, 200)
    passage = words(rng, 50)
    texts += [long_text[start : start + 80] for start in range(0, 60, 6)]
    texts += [passage + words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(60)]
    texts += [words(rng, 70) for _ in range(30)] + [words(rng, 40)] * 150
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = make_near_duplicate_corpus(1)
    assert records(find_near_duplicates(table(spark, rows))) == brute_force_jaccard(
        rows
    )


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower the size thresholds so that a few dozen shingle sets count as a large cluster."""
    for name, weight in {
        "LIGHT_BLOCK": 1_500,
        "HEAVY_BLOCK": 3_000,
        "LARGE_FAMILY": 6_000,
    }.items():
        monkeypatch.setattr(jaccard_join, name, weight)


def test_preconnecting_large_clusters_keeps_same_documents(spark, small_blocks):
    rows = make_near_duplicate_corpus(5)
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(table(spark, rows)).collect()
    )
    assert retained_ids == sorted(
        {component for _, _, component, _ in brute_force_jaccard(rows)}
    )


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, small_blocks, monkeypatch
):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_and_link_tile(tile, threshold):
        rows_processed.add(len(tile))
        return link_tile(tile, threshold)

    base_tokens = words(random.Random(6), 200)
    deletion_pairs = combinations(range(0, 200, 8), 2)
    rows = list(
        enumerate(
            " ".join(word for i, word in enumerate(base_tokens) if i not in deleted)
            for deleted in deletion_pairs
        )
    )
    monkeypatch.setattr(jaccard_join, "link_tile", count_and_link_tile)
    assert [
        row.doc_id for row in drop_near_duplicates(table(spark, rows)).collect()
    ] == [0]
    assert rows_processed.value < 8 * len(rows)


@pytest.mark.parametrize("triples", [2, 100])
def test_link_tile_handles_low_and_high_shingle_cardinality(triples):
    shingle_sets = [
        range(10 * triple, 10 * triple + size)
        for triple in range(triples)
        for size in (10, 8, 7)
    ]
    rows = [
        {
            "set_id": set_id,
            "id": set_id,
            "group": set_id,
            "shared": list(shingles),
            "size": len(shingles),
        }
        | {
            "prefix_length": len(shingles) // 5 + 1,
            "copies": 1,
            "visitor": set_id % 2 == 1,
        }
        | {"turn": 0, "connected": False}
        for set_id, shingles in enumerate(shingle_sets)
    ]
    actual = link_tile(pa.Table.from_pylist(rows), Fraction(4, 5)).sort_by("id")
    assert actual["n_links"].to_pylist() == [1, 2, 1] * triples
    assert [root // 3 for root in actual["linked_id"].unique().to_pylist()] == list(
        range(triples)
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 10), 1), (Fraction(1), 3)]
)
def test_custom_thresholds_and_shingle_widths(spark, threshold, width):
    rows = make_near_duplicate_corpus(3)[:150]
    result_df = find_near_duplicates(
        table(spark, rows), threshold=float(threshold), width=width
    )
    assert records(result_df) == brute_force_jaccard(rows, threshold, width)


def test_threshold_boundary_case_folding_and_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        *[
            (100, "a b c d e f g h"),
            (101, "A\tB  c d e\nf g h i"),
            (102, "k l m n o p q"),
            (103, "k l m n o p q r"),
        ],
        *[
            (104, "É"),
            (105, "é"),
            (106, "twice the same"),
            (106, "twice the same"),
            (None, "twice the same"),
        ],
        *[(108, "one id"), (108, "two texts"), (107, "one id"), (109, "two texts")],
    ]
    actual = records(find_near_duplicates(table(spark, rows)))
    assert actual == brute_force_jaccard(rows)
    assert {
        (101, 5, 100, 1),
        (103, 4, 103, 0),
        (105, 1, 105, 0),
        (109, 1, 107, 1),
        (None, 1, None, 0),
    } <= set(actual)


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    expected = [
        (1, "a b", 7, "x"),
        (3, "c", 8, "y"),
        (4, None, 9, "z"),
        (5, None, 9, "z"),
        (None, "c", 0, None),
    ]
    documents_df = table(
        spark,
        [*expected, (2, "A  B", 1, "x"), expected[1]],
        "id bigint, body string, count int, doc_id string",
    )
    assert records(
        drop_near_duplicates(documents_df, key="id", text="body")
    ) == Counter(expected)


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
