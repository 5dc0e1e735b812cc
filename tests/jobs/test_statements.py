"""Compare every job that has an equivalent SQL query with the result of that query in DuckDB."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tablewright.catalog import discover_jobs, get_job_sql
from tests.support import assert_tables_equal, get_physical_plan, run_sql

SQL_JOBS = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_job_sql(job)
]
# Matches a join without join keys, or a window that shuffles all rows into a single partition.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of checkpointed DataFrames, since a job's final plan no longer includes them."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_tables_equal(
        job(spark, small_dir).toArrow(), run_sql(get_job_sql(job), small_dir)
    )
