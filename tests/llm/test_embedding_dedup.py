"""Compare the sharded HNSW search with a brute-force cosine similarity matrix."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import embedding_dedup
from tablewright.llm.embedding_dedup import find_similar_vectors
from tablewright.llm.hnsw import HnswGraph
from tablewright.llm.queries import embedding_duplicates
from tablewright.llm.shard_search import SearchSettings
from tests.llm.corpora import reference_components, table
from tests.support import to_indexed_pandas, load, records

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate singletons, pairs above and below the threshold, loose and tight clusters, and many exact duplicates."""
    rng = np.random.default_rng(6)
    base_vectors = l2_normalise(rng.normal(size=(900, 32)))
    paired_vectors = base_vectors[:300] + rng.uniform(
        0.2, 0.6, (300, 1)
    ) * l2_normalise(rng.normal(size=(300, 32)))
    loose_cluster = base_vectors[300] + 0.36 * l2_normalise(rng.normal(size=(120, 32)))
    tight_cluster = base_vectors[301] + 0.05 * l2_normalise(rng.normal(size=(200, 32)))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                3 * paired_vectors,
                loose_cluster,
                tight_cluster,
                [base_vectors[302]] * 700,
            ]
        )
    ).astype(np.float32)


def brute_force_dedup(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = l2_normalise(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return adjacency.sum(axis=1) - 1, np.array(list(components.values()))


def test_wider_beam_improves_recall_on_deserialized_graph():
    rng = np.random.default_rng(7)
    points, queries = (
        l2_normalise(rng.normal(size=(count, 24))).astype(np.float32)
        for count in (3_000, 200)
    )
    graph = HnswGraph.from_lists(
        points, *HnswGraph.build(points, degree=8, beam=32).to_lists()
    )
    assert [len(layer) for layer in graph.layers] == [3_000, 375, 46, 5]
    nearest = (queries @ points.T).argmax(axis=1)
    narrow_hits, wide_hits = (
        np.sum(nearest[query] == node)
        for query, node in (graph.search(queries, beam, -1) for beam in (4, 64))
    )
    assert narrow_hits < wide_hits >= 0.95 * len(queries)


def test_failed_recall_audit_falls_back_to_exact_search(spark, vectors):
    undersized_settings = SearchSettings(recall=1, degree=2, build_beam=1, max_beam=2)
    result_df = find_similar_vectors(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        undersized_settings,
        audit_every=1,
    )
    actual, (n_links, components) = to_indexed_pandas(
        result_df, "vec_id"
    ), brute_force_dedup(vectors)
    assert (
        actual.n_links.tolist() == n_links.tolist()
        and actual.component_id.tolist() == components.tolist()
    )


def test_threshold_boundary_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (21, [3.0, 1.0, 0.0]),
            (22, [3.0, 0.0, 1.0]),
            (23, [-3.0, 1.0, 0.0]),
            (24, [-3.0, 0.0, 1.000001]),
        ],
        *[
            (25, [1e300, 1e300]),
            (26, [1e-300, 1e-300]),
            (27, [1.0]),
            (27, [1.0]),
            (None, [1.0]),
        ],
    ]
    vectors_df = table(spark, rows, "id int, vector array<double>").withColumns(
        {"shard": F.lit("x"), "kept": F.lit(1)}
    )
    assert records(
        find_similar_vectors(vectors_df, key="id", vector="vector").drop("exact_links")
    ) == Counter(
        [(key, 0, key, True) for key in (*range(len(invalid_vectors)), 23, 24, None)]
        + [(21, 1, 21, True), (22, 1, 21, False), (25, 1, 25, True), (26, 1, 25, False)]
        + [(27, 1, 27, True)] * 2
    )


def test_edge_counted_once_when_other_shards_lack_matching_dimension(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SHARD_VALUES", 400)
    rows = enumerate(
        [value] * dimension for dimension in range(1, 13) for value in (1.0, 2.0)
    )
    actual = to_indexed_pandas(
        find_similar_vectors(table(spark, rows, VECTOR_SCHEMA), audit_every=1), "vec_id"
    )
    assert actual.n_links.tolist() == actual.exact_links.tolist() == [1] * 24


def test_empty_table(spark):
    assert find_similar_vectors(table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_sample_embeddings_match_brute_force(spark, small_dir):
    n_links, _ = brute_force_dedup(np.stack(load(small_dir, "embeddings").embedding))
    assert (
        to_indexed_pandas(
            embedding_duplicates(spark, small_dir), "vec_id"
        ).n_links.tolist()
        == n_links.tolist()
    )
