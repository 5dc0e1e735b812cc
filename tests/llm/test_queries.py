"""Test the corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tablewright.catalog import get_job_sql
from tablewright.llm.queries import (
    benchmark_contamination,
    boilerplate_removal,
    shingle_duplicates,
)
from tests.support import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    "query", [benchmark_contamination, boilerplate_removal, shingle_duplicates]
)
def test_query_matches_reference_sql_on_sample_tables(spark, data_dir, query):
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(get_job_sql(query), data_dir)
    )
