"""Compare connected components with a set-based reference implementation."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.components import connected_components, union_sets
from tests.llm.corpora import reference_components, table


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_local_union_find_matches_reference(edges):
    roots = np.arange(20)
    union_sets(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_components(range(20), edges)


def test_empty_edge_table(spark):
    assert connected_components(
        table(spark, [], "a bigint, b bigint"), "a", "b"
    ).isEmpty()
