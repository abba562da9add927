"""Streaming queries. Each replays the stored feed through a streaming job and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from oddhours.config import SIGNALS
from oddhours.jobs.event_log import daily_table, event_table, score_table
from oddhours.schemas import DAY_KEYS
from oddhours.sources.inputs import read_input
from oddhours.sources.scratch import new_scratch_path
from oddhours.streaming import activity, detections, ingest, scores, status
from oddhours.streaming.replay import replay


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *tables: str
) -> str:
    """Run `job` with the replayed feed, the named static tables and a new output folder, and return that folder."""
    folder = new_scratch_path(spark, job.__name__)
    static_dfs = [read_input(spark, data_dir, name) for name in tables]
    replay(
        read_input(spark, data_dir, "siem_feed"),
        "received_at",
        lambda feed: job(feed, *static_dfs, folder),
    )
    return folder


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate feed events, adding calendar columns and whether each arrived on time."""
    folder = _replay_feed(spark, data_dir, ingest.ingest_feed)
    on_time_events = ingest.live_event_table(spark, folder).read()
    return on_time_events.union(ingest.untimely_event_table(spark, folder).read())


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as a stream and profile the resulting event table by date."""
    lines = read_input(spark, data_dir, "log_csv_lines")
    folder = new_scratch_path(spark, "csv-stream")
    replay(lines, "line_id", lambda stream: ingest.ingest_csv_lines(stream, folder))
    events = event_table(spark, folder).read()
    return events.groupBy("date").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.min("log_id").alias("min_log_id"),
        F.max("log_id").alias("max_log_id"),
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity per user, emitting each day once when its window closes."""
    folder = _replay_feed(spark, data_dir, activity.record_closed_days)
    return daily_table(spark, folder).read().drop("is_insider_threat")


def stream_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each closed day of the feed against the user's stored history."""
    folder = _replay_feed(spark, data_dir, scores.score_closed_days, "access_logs")
    daily_scores = score_table(spark, folder).read()
    return daily_scores.select(
        *DAY_KEYS, "daily_events", *SIGNALS, "threat_score", "threat_tier"
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming score with the user's 7-day rolling mean and whether it raised an alert."""
    folder = _replay_feed(spark, data_dir, scores.raise_alerts, "access_logs")
    return scores.rolling_score_table(spark, folder).read()


def stream_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's latest score, which is provisional until its daily window closes."""
    folder = _replay_feed(spark, data_dir, status.track_user_status, "access_logs")
    return status.user_status(spark, folder)


def stream_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid location changes on closed days of the feed, handling out-of-order events."""
    folder = _replay_feed(spark, data_dir, detections.detect_location_changes)
    return detections.location_change_table(spark, folder).read()


def stream_failed_login_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows in which a user had at least three failed logins."""
    folder = _replay_feed(spark, data_dir, detections.warn_of_failed_logins)
    return detections.login_warning_table(spark, folder).read().drop("date")


def stream_watched_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in which a user under enhanced monitoring accessed a sensitive resource."""
    job = detections.report_watched_access
    folder = _replay_feed(spark, data_dir, job, "watch_cases", "resource_catalog")
    return detections.watched_access_table(spark, folder).read()
