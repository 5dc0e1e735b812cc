"""Tests for streaming job restarts, crash recovery, and late or duplicate data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from tablewright.catalog import get_job_sql
from tablewright.sources.files import VersionedFolder
from tablewright.sources.tables import literal_table, read_table
from tablewright.streaming import keyed_table
from tablewright.streaming.churn_scoring import score_accounts, stream_churn_scoring
from tablewright.streaming.experiment_monitor import stream_ab_monitor
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.landing import Landing
from tablewright.streaming.ride_demand import (
    stream_ride_hourly,
    get_quarantine_table,
    update_hourly_demand,
)
from tablewright.streaming.running_profile import incremental_profile_merge
from tests.support import assert_tables_equal, load, records, run_sql


@contextmanager
def crashing_before_publication(number: int) -> Iterator[None]:
    """Inject a failure between writing and publishing the ``number``-th version, and expect the block to raise."""
    original_publish = VersionedFolder.publish
    call_counter = count(1)

    def failing_publish(directory, version) -> None:
        if next(call_counter) == number:
            raise OSError("power cut")
        original_publish(directory, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(VersionedFolder, "publish", failing_publish)
        yield


def test_upserts_replace_rows_and_are_idempotent_across_snapshots(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    schema, expected = "name string, value int", {}
    table = KeyedTable(spark, out_dir, schema, ["name"])
    assert table.read().count() == 0
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {None: 3}, {"b": None}, {None: 5}]
    ):
        assert table.upsert(
            literal_table(spark, updates.items(), schema), f"step{batch_id}"
        )
        expected |= updates
        assert dict(table.read().collect()) == expected
    assert not table.upsert(literal_table(spark, [("a", 9)], schema), "step1")
    assert dict(table.read().collect()) == expected


@pytest.mark.parametrize(
    "job", [stream_ride_hourly, stream_ab_monitor, incremental_profile_merge]
)
def test_job_recovers_from_crash_without_data_loss_or_duplicates(
    spark, rough_dir, out_dir, job
):
    single_file_batch_kwargs = (
        {} if job is incremental_profile_merge else {"batch_bytes": 1}
    )
    with crashing_before_publication(3):
        job(spark, rough_dir, out_dir, **single_file_batch_kwargs)
    expected = run_sql(get_job_sql(job), rough_dir)
    assert_tables_equal(job(spark, rough_dir, out_dir).toArrow(), expected)
    assert_tables_equal(job(spark, rough_dir, out_dir).toArrow(), expected)


@pytest.mark.parametrize("first_files", [1, 3])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_ride_hourly, "ride_pickups"),
        (incremental_profile_merge, "ride_pickups"),
        (stream_ab_monitor, "page_visits"),
        (stream_churn_scoring, "telecom_accounts"),
    ],
)
def test_rerun_ingests_late_arriving_file(
    spark, small_dir, tmp_path, out_dir, job, table, first_files
):
    rows = pq.read_table(f"{small_dir}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    # The late file contains only test accounts (churn scoring), or the rest of one month plus all later months.
    sort_key, n_late_rows = (
        ([("origin", "descending")], 20)
        if job is stream_churn_scoring
        else (rows.schema[0].name, 500)
    )
    rows = rows.sort_by(sort_key)
    table_dir.mkdir()
    for part in range(first_files):
        pq.write_table(
            rows[:-n_late_rows][part::first_files], table_dir / f"{part}.parquet"
        )
    initial_records = records(job(spark, str(tmp_path), out_dir))
    pq.write_table(rows[-n_late_rows:], table_dir / "late.parquet")
    os.utime(table_dir / "late.parquet", (0, 10**9))

    rerun_df = job(spark, str(tmp_path), out_dir)
    if job is stream_churn_scoring:
        model = PipelineModel.load(
            VersionedFolder(spark, f"{out_dir}/{job.__name__}/model").latest().path
        )
        expected = score_accounts(
            read_table(spark, small_dir, table).where("origin = 'test'"), model
        ).toArrow()
    else:
        expected = run_sql(get_job_sql(job), small_dir)
    assert_tables_equal(rerun_df.toArrow(), expected)
    assert records(rerun_df) != initial_records


def test_late_and_redelivered_reports_are_counted_once_across_runs(
    spark, small_dir, out_dir, tmp_path
):
    reports = pq.read_table(f"{small_dir}/ride_pickups.parquet").sort_by(
        [("received_at", "descending")]
    )
    landing = Landing(str(tmp_path / "landing"))
    Path(landing.path).mkdir()
    for name, batch in (("newest", reports[:500]), ("everything", reports)):
        pq.write_table(batch, f"{landing.path}/{name}.parquet")
        demand_df = update_hourly_demand(spark, landing, out_dir)
    assert_tables_equal(
        demand_df.toArrow(), run_sql(get_job_sql(stream_ride_hourly), small_dir)
    )
    n_quarantined = get_quarantine_table(spark, out_dir).read().count()
    assert (
        n_quarantined
        == len(reports["report_id"].unique()) - demand_df.toPandas().reports.sum()
        > 0
    )
