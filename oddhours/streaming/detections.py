"""Streaming detections that do not require a baseline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import DataStreamWriter

from oddhours.functions.clock import as_wall_clock, date_literal
from oddhours.functions.labels import is_action
from oddhours.functions.signals import failed_login_signal
from oddhours.jobs.event_log import prune_by_id_ranges
from oddhours.operators.access import watched_access
from oddhours.operators.movement import detect_rapid_location_changes
from oddhours.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    EVENTS,
    STRING,
    TIMESTAMP,
    build_schema,
    select_fields,
)
from oddhours.sources.table import Table
from oddhours.streaming.feed import (
    GRACE_HOURS,
    first_open_date,
    deduplicate_open_day_events,
    filter_timely_deliveries,
)
from oddhours.streaming.sinks import append_once, create_batch_writer

LOCATION_EVENTS = select_fields(
    EVENTS, ["log_id", "user_id", "timestamp", "location", "date"]
)
LOCATION_CHANGES = build_schema(
    *LOCATION_EVENTS[:-1],
    previous_log_id=BIGINT,
    previous_timestamp=TIMESTAMP,
    previous_location=STRING,
)
LOGIN_WARNINGS = build_schema(
    user_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    failures=BIGINT,
    failed_login_score=DOUBLE,
    date=DATE,
)
WATCHED_ACCESS = build_schema(
    *select_fields(
        EVENTS, ["log_id", "user_id", "timestamp", "resource_accessed", "action_type"]
    ),
    case_id=BIGINT,
)


def location_change_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of detected rapid location changes."""
    return Table(spark, f"{folder}/location_changes", LOCATION_CHANGES)


def login_warning_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of failed-login warnings, partitioned by window start date."""
    return Table(spark, f"{folder}/login_warnings", LOGIN_WARNINGS, "date")


def watched_access_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of sensitive resource accesses by watchlisted users."""
    return Table(spark, f"{folder}/watched_access", WATCHED_ACCESS)


def detect_location_changes(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Append each day's rapid location changes once the day closes and its event sequence is final.

    Events are buffered in a table rather than in per-user state, where a high-volume user would overload one task.
    """

    def process_batch(events: DataFrame, batch_id: int) -> None:
        event_buffer = Table(
            events.sparkSession, f"{folder}/sightings", LOCATION_EVENTS, "date"
        )
        output_table = location_change_table(events.sparkSession, folder)
        append_once(event_buffer, events, batch_id)
        previous_open_from = date.fromisoformat(
            output_table.mark("open_from", date.min.isoformat())
        )
        open_from = first_open_date(events.agg(F.max("timestamp")).first()[0])
        closed_dates = [
            day for day in event_buffer.dates() if previous_open_from <= day < open_from
        ]
        if closed_dates:
            # Include the previous day to detect changes that span midnight.
            changes = detect_rapid_location_changes(
                event_buffer.read([min(closed_dates) - timedelta(1), *closed_dates])
            )
            new_changes = changes.filter(
                col("timestamp").cast("date") >= date_literal(min(closed_dates))
            )
            output_table.append(new_changes, open_from=open_from.isoformat())

    return create_batch_writer(
        deduplicate_open_day_events(feed, *LOCATION_EVENTS.names).select(
            LOCATION_EVENTS.names
        ),
        process_batch,
        folder,
    )


def warn_of_failed_logins(
    feed: DataFrame,
    folder: str,
    period: str = "10 minutes",
    slide: str = "5 minutes",
    min_failures: int = 3,
) -> DataStreamWriter:
    """Upsert a warning as soon as a user reaches `min_failures` failed logins within a sliding window."""
    warnings = (
        filter_timely_deliveries(feed.filter(is_action("FAILED_LOGIN")), "user_id")
        # An event from the very start of a day is still timely if it arrives before that day closes.
        .withWatermark("event_time", f"{24 + GRACE_HOURS} hours")
        .dropDuplicates(["log_id", "event_time"])
        .groupBy("user_id", window("event_time", period, slide))
        .agg(count("*").alias("failures"))
        .filter(f"failures >= {min_failures}")
        .withColumns(
            {
                "window_start": as_wall_clock("window.start"),
                "window_end": as_wall_clock("window.end"),
                "date": as_wall_clock("window.start").cast("date"),
                "failed_login_score": expr(f"{failed_login_signal('failures')} / 100"),
            }
        )
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        keys = updates.select("date", "user_id", "window_start")
        login_warning_table(updates.sparkSession, folder).merge(updates, replacing=keys)

    return create_batch_writer(warnings, upsert_batch, folder, output_mode="update")


def report_watched_access(
    feed: DataFrame, cases: DataFrame, catalog: DataFrame, folder: str
) -> DataStreamWriter:
    """Append each sensitive access by a watchlisted user on its first delivery, regardless of arrival order."""

    def process_batch(events: DataFrame, _: int) -> None:
        output_table = watched_access_table(events.sparkSession, folder)
        findings = watched_access(events, cases, catalog)
        output_table.append(
            findings.join(
                prune_by_id_ranges(output_table, events), "log_id", "left_anti"
            )
        )

    return create_batch_writer(
        feed.select(WATCHED_ACCESS.names[:-1]), process_batch, folder
    )
