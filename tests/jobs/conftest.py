"""Fixtures for running jobs on the dirty sample data and reading their outputs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tablewright.catalog import Job
from tablewright.sources.outputs import output_path, read_output


@pytest.fixture
def run(spark, rough_dir) -> Callable[[Job], DataFrame]:
    """Provide a job runner that returns the result DataFrame."""
    return lambda job: job(spark, rough_dir)


@pytest.fixture
def publish(
    spark, rough_dir, out_dir
) -> Callable[[Job], tuple[DataFrame, Callable[[str], DataFrame]]]:
    """Provide a job runner that returns the result and a function to read the other output tables by name."""
    return lambda job: (
        job(spark, rough_dir, out_dir),
        partial(read_output, spark, out_dir, job.__name__),
    )


@pytest.fixture
def tables_of(spark, out_dir) -> Callable[[str], Callable[[str], pd.DataFrame]]:
    """Provide a factory that takes a job name and returns a pandas reader for its tables in ``out_dir``."""
    return lambda job_name: lambda table_name: pd.read_parquet(
        output_path(spark, out_dir, job_name, table_name)
    )
