"""Tests for the maintenance jobs that keep a store's tables in sync."""

import pytest

from oddhours.jobs import retention
from oddhours.jobs.event_log import (
    create_event_log,
    daily_table,
    score_table,
    read_event_log,
)
from oddhours.operators.scoring import score_days
from oddhours.sources.inputs import read_input
from tests.support import Stopped, assert_tables_equal, run_reference_sql


def test_purge_preserves_scores_and_is_restartable_and_idempotent(
    spark, awkward_dir, tmp_path, stop_before
):
    full_dir, purged_dir, repurged_dir = (
        str(tmp_path / name) for name in ("full", "purged", "again")
    )
    cases_df = read_input(spark, awkward_dir, "watch_cases")
    create_event_log(read_input(spark, awkward_dir, "access_logs"), full_dir)
    stop_before("events")
    with pytest.raises(Stopped):
        retention.purge_expired(full_dir, purged_dir, cases_df, days=10)
    retention.purge_expired(full_dir, purged_dir, cases_df, days=10)
    retention.purge_expired(purged_dir, repurged_dir, cases_df, days=10)

    report = retention.retention_report(spark, purged_dir).toArrow()
    assert_tables_equal(retention.retention_report(spark, repurged_dir), report)
    assert_tables_equal(
        score_days(retention.read_full_history(spark, repurged_dir)),
        run_reference_sql(awkward_dir, "threat_scores"),
    )
    on_disk_count = (
        spark.read.parquet(f"{purged_dir}/events").select("log_id").distinct().count()
    )
    assert (
        on_disk_count
        == sum(report["kept_events"].to_pylist())
        < read_event_log(spark, full_dir).count()
    )
