"""Test the vectorized array helpers against plain Python loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.ragged import deduplicate_lists, batch_slices, list_sums, to_arrow
from tablewright.llm.text_blocks import (
    TextBlock,
    map_text_blocks,
    byte_class,
    find_runs,
)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é ", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    block = TextBlock.of(texts)
    starts, lengths = find_runs(block.mask(byte_class(rb"\S")))
    expected = [(text or "").split() for text in texts]
    all_words = [word for words in expected for word in words]
    hashes = block.hashes(starts, lengths).tolist()
    assert block.counts(starts).tolist() == list(map(len, expected))
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5))))
def test_list_deduplication_and_sums_match_builtins(lists):
    values = np.array([value for sublist in lists for value in sublist], int)
    counts = np.array(list(map(len, lists)), int)
    assert to_arrow(*deduplicate_lists(values, counts)).to_pylist() == [
        sorted(set(sublist)) for sublist in lists
    ]
    assert list_sums(values, counts).tolist() == list(map(sum, lists))


@given(st.lists(st.integers(0, 30)))
def test_batches_cover_all_items_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in batch_slices(np.array(sizes, int), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@pytest.fixture
def default_batches(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_arrow_batch_size_is_bounded_without_splitting_texts(spark, default_batches):
    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                {"length": len(text), "held": texts.get_total_buffer_size()}
                for text in texts.to_pylist()
            ]
        )

    texts_df = spark.range(0, 1_000, 1, 1).select(
        F.expr("repeat('x', if(id = 500, 3000000, 30000))").alias("text")
    )
    result = [
        row[0]
        for row in texts_df.select(
            map_text_blocks(measure_batch, "text", "length bigint, held bigint")
        ).collect()
    ]
    assert [row.length for row in result] == [
        3_000_000 if row_id == 500 else 30_000 for row_id in range(1_000)
    ]
    assert max(row.held for row in result) < 6_000_000


def test_session_batch_size_is_not_overridden(spark, default_batches):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    map_text_blocks(lambda texts: texts, "text", "string")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"
