"""Check that streaming results are unaffected by micro-batch boundaries, restarts and duplicate deliveries."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from oddhours.jobs.event_log import daily_table, event_table, score_table
from oddhours.schemas import EVENTS, FEED, RESOURCE_CATALOG, WATCH_CASES
from oddhours.sources.inputs import read_input
from oddhours.streaming import activity, detections, ingest, scores, status
from oddhours.streaming.replay import (
    run_available_now,
    write_landing_batches,
    read_landing_folder,
    replay,
)
from tests.support import (
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
)


@pytest.fixture
def run_with_stops(spark, awkward_dir, folder, stop_before):
    """Run a job on the edge-case inputs in three batches, injecting one failure before writing each given table."""

    def run_job(
        job,
        *static_tables: str,
        fail_before: list[str],
        source: str = "siem_feed",
        order_col: str = "received_at"
    ) -> None:
        static_dfs = [read_input(spark, awkward_dir, name) for name in static_tables]
        for batch_index, stream_df in enumerate(
            write_landing_batches(read_input(spark, awkward_dir, source), order_col, 3)
        ):
            for table in fail_before if batch_index == 1 else []:
                stop_before(table)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    run_available_now(job(stream_df, *static_dfs, folder))
            run_available_now(job(stream_df, *static_dfs, folder))

    return run_job


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Append feed rows to the landing directory and run a job on all available data."""

    def run_job(job, *rows: dict) -> None:
        make_df(spark, rows, FEED).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        run_available_now(
            job(read_landing_folder(spark, str(tmp_path / "landing"), FEED), folder)
        )

    return run_job


def test_feed_ingest(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(ingest.ingest_feed, fail_before=["quarantine/live_events"])
    timely_df = ingest.live_event_table(spark, folder).read()
    quarantined_df = ingest.untimely_event_table(spark, folder).read()
    assert_tables_equal(
        timely_df.union(quarantined_df),
        run_reference_sql(awkward_dir, "stream_log_ingest"),
    )
    assert {row.status for row in timely_df.collect()} == {"timely"}
    assert {row.status for row in quarantined_df.collect()} == {
        "incomplete",
        "future",
        "late",
    }


def test_csv_ingest(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(
        ingest.ingest_csv_lines,
        fail_before=["lines"],
        source="log_csv_lines",
        order_col="line_id",
    )
    assert_tables_equal(
        event_table(spark, folder).read(), run_reference_sql(awkward_dir, "csv_ingest")
    )


def test_daily_activity(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(activity.record_closed_days, fail_before=["daily"])
    daily_df = daily_table(spark, folder).read().drop("is_insider_threat")
    assert_tables_equal(
        daily_df, run_reference_sql(awkward_dir, "stream_daily_activity")
    )


def test_scores_and_alerts(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(
        scores.raise_alerts,
        "access_logs",
        fail_before=["scores", "rolling_scores", "alerts"],
    )
    expected = run_reference_sql(awkward_dir, "stream_threat_scores")
    rolling_table = scores.rolling_score_table(spark, folder)
    assert_tables_equal(
        score_table(spark, folder)
        .read(rolling_table.dates())
        .select(expected.schema.names),
        expected,
    )
    assert_tables_equal(
        rolling_table.read(), run_reference_sql(awkward_dir, "stream_alerts")
    )
    alerts_df = scores.alert_table(spark, folder).read()
    assert_tables_equal(alerts_df, rolling_table.read().filter("alert"))
    assert not alerts_df.isEmpty()


def test_user_status(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(status.track_user_status, "access_logs", fail_before=["user_status"])
    assert_tables_equal(
        status.user_status(spark, folder),
        run_reference_sql(awkward_dir, "stream_user_status"),
    )


def test_location_changes(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(detections.detect_location_changes, fail_before=["location_changes"])
    changes_df = detections.location_change_table(spark, folder).read()
    assert_tables_equal(
        changes_df, run_reference_sql(awkward_dir, "stream_location_change")
    )


def test_failed_login_warnings(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(detections.warn_of_failed_logins, fail_before=["login_warnings"])
    warnings_df = detections.login_warning_table(spark, folder).read().drop("date")
    assert_tables_equal(
        warnings_df, run_reference_sql(awkward_dir, "stream_failed_login_windows")
    )


def test_watchlist_access(spark, awkward_dir, folder, run_with_stops):
    run_with_stops(
        detections.report_watched_access,
        "watch_cases",
        "resource_catalog",
        fail_before=["watched_access"],
    )
    findings_df = detections.watched_access_table(spark, folder).read()
    assert_tables_equal(
        findings_df, run_reference_sql(awkward_dir, "stream_watched_access")
    )


def test_day_closes_at_1am_and_ignores_late_events(spark, folder, deliver, caplog):
    def get_daily_event_counts() -> list[int]:
        return [row.daily_events for row in daily_table(spark, folder).read().collect()]

    morning_event = make_event(at(0, 9))
    deliver(
        activity.record_closed_days, morning_event, make_event(at(1, 1, 0, -1), "owl")
    )
    assert get_daily_event_counts() == []
    deliver(
        activity.record_closed_days,
        morning_event,
        make_event(at(0), received_at=at(1, 1, 0, -1)),
        make_event(at(1, 1), "owl"),
    )
    assert get_daily_event_counts() == [2]
    deliver(
        activity.record_closed_days,
        morning_event,
        make_event(at(0, 10), received_at=at(1, 1)),
    )
    assert (
        get_daily_event_counts() == [2]
        and "left out 1 repeated or out-of-order" in caplog.text
    )


def test_duplicate_arriving_long_after_original_is_dropped(spark, folder, deliver):
    original_event = make_event(at(0, 9))
    for rows in (
        [original_event],
        [original_event, make_event(at(9))],
        [original_event],
    ):
        deliver(ingest.ingest_feed, *rows)
    assert ingest.live_event_table(spark, folder).read().count() == 2


def test_warning_is_emitted_immediately_and_updated_by_late_events(
    spark, folder, deliver
):
    def make_failed_logins(count: int, received_at) -> list[dict]:
        return [
            make_event(at(0, 0, n), action_type="FAILED_LOGIN", received_at=received_at)
            for n in range(count)
        ]

    def get_warnings() -> list[tuple]:
        table = detections.login_warning_table(spark, folder)
        return sorted(
            table.read()
            .select("window_start", "failures", "failed_login_score")
            .collect()
        )

    deliver(
        detections.warn_of_failed_logins,
        *make_failed_logins(3, at(0, 0, 3)),
        make_event(at(1), action_type="FAILED_LOGIN")
    )
    assert get_warnings() == [(at(0, 0, -5), 3, 1.5), (at(0), 3, 1.5)]
    deliver(detections.warn_of_failed_logins, *make_failed_logins(2, at(1, 0, 59)))
    assert get_warnings() == [(at(0, 0, -5), 5, 2), (at(0), 5, 2)]


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    replay(
        make_df(session, [make_event(at())], FEED),
        "received_at",
        partial(activity.record_closed_days, folder=folder),
        1,
    )
    assert (
        len(list(Path(folder).glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"


@pytest.mark.parametrize("job", ["ingest", "watch"])
def test_no_data_loss_with_out_of_order_files_and_far_future_received_at(
    spark, folder, deliver, job
):
    cases_df = make_df(
        spark, [{"case_id": 1, "user_id": "ada", "opened_at": at(-9)}], WATCH_CASES
    )
    catalog_df = make_df(
        spark, [{"resource_accessed": "wiki", "is_sensitive": True}], RESOURCE_CATALOG
    )
    stream_job, table_getters = {
        "ingest": (
            ingest.ingest_feed,
            [ingest.live_event_table, ingest.untimely_event_table],
        ),
        "watch": (
            lambda feed_df, output_dir: detections.report_watched_access(
                feed_df, cases_df, catalog_df, output_dir
            ),
            [detections.watched_access_table],
        ),
    }[job]
    future_event = make_event(at(1), received_at=at(9000))
    new_event = make_event(at(5))
    old_event = make_event(at(0))
    for rows in (
        [future_event, future_event, new_event],
        [old_event, old_event],
        [old_event, new_event, future_event],
    ):
        deliver(stream_job, *rows)
    stored_ids = [
        row.log_id
        for get_table in table_getters
        for row in get_table(spark, folder).read().collect()
    ]
    assert sorted(stored_ids) == [
        future_event["log_id"],
        new_event["log_id"],
        old_event["log_id"],
    ]


def test_micro_batch_scores_and_writes_only_affected_users(spark, folder, deliver):
    history_df = make_df(
        spark,
        [
            make_event(at(day, 9), user)
            for user in ("ada", "bo", "cy")
            for day in range(-20, 0)
        ],
        EVENTS,
    )

    def track_status(feed_df, folder):
        return status.track_user_status(
            feed_df, history_df, folder, batches_per_clearing=2
        )

    def get_statuses() -> list[tuple]:
        return sorted(
            status.user_status(spark, folder)
            .select("user_id", "threat_score", "provisional")
            .collect()
        )

    table = status.status_table(spark, folder)
    deliver(
        track_status,
        make_event(at(0, 9)),
        make_event(at(0, 9), "bo"),
        make_event(at(0, 9), "new"),
    )
    deliver(track_status, make_event(at(1, 9), action_type="EXPORT"))
    assert [
        row.user_id for row in spark.read.parquet(table.folders()[-1]).collect()
    ] == ["ada"]
    assert get_statuses() == [
        ("ada", 3.6, True),
        ("bo", 0, False),
        ("new", None, False),
    ]
    deliver(track_status, make_event(at(1, 10), location="South"))
    assert get_statuses()[0] == ("ada", 8.6, True) and table.read().count() == 3
