"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import get_physical_plan


@pytest.fixture
def assert_native(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], None]:
    """Return a function asserting that a result and its checkpoints use no Python UDFs, Cartesian or nested loop joins."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def assert_plans_are_native(result_df: DataFrame) -> None:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            "".join([*plans, get_physical_plan(result_df)]),
        )

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan_and_checkpoint)
    return assert_plans_are_native
