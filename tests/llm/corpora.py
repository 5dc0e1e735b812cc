"""Small synthetic test corpora and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.tables import literal_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "Ünï cödé 語 😀",
    "\x00",
    "a" * 60_000,
    "word after word\n" * 10_000,
]


def words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random synthetic words from a vocabulary of the given size."""
    return [
        "".join(
            chr(ord("b") + int(digit)) for digit in f"{rng.randrange(vocabulary):03}"
        )
        for _ in range(count)
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return literal_table(spark, rows, schema).repartition(3)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
