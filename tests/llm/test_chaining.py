"""Test that an operator's output can feed a Python UDF without being materialized first."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tablewright.llm.boilerplate import drop_boilerplate
from tablewright.llm.decontamination import cut_contamination, find_contamination
from tablewright.llm.text_blocks import map_text_blocks
from tests.llm.corpora import table


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (lambda documents_df, _: drop_boilerplate(documents_df, F.lit("site")), "text"),
        (find_contamination, "n_hit"),
        (cut_contamination, "text"),
    ],
)
def test_operator_output_chains_into_python_udf(spark, operator, column):
    documents_df = table(
        spark, [(doc_id, f"Menu\nstory {doc_id} ends here") for doc_id in range(3)]
    )
    result_df = operator(
        documents_df, table(spark, [(1, "story 1")], "item_id bigint, text string")
    )
    udf_result_df = result_df.select(map_text_blocks(pc.ascii_upper, column, "string"))
    assert sorted(udf_result_df.collect()) == sorted(
        result_df.select(F.upper(column)).collect()
    )
