"""Detect concurrent sessions, overnight sessions and failed login bursts for each user.

No window here runs over a user's raw events. Events are pre-aggregated per timestamp or short time bucket,
so window sizes are bounded by time rather than volume: the seconds in an hour, or the timestamps in a second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    when,
)

from oddhours.functions.clock import minutes_interval, to_second_index, to_time_bucket
from oddhours.functions.labels import is_action, is_exfil
from oddhours.sources.scratch import materialize

# Longer durations are log collector errors, not real sessions.
MAX_SESSION_MINUTES = 1440


def _session_end() -> Column:
    """Return the end time of the session that an event opens, or null if it opens none."""
    opens_session = col("session_duration_min").between(1, MAX_SESSION_MINUTES)
    return when(
        opens_session, col("timestamp") + minutes_interval("session_duration_min")
    )


def _filter_multi_location_spans(spans: DataFrame) -> DataFrame:
    """Keep spans that start on a day when their user is active at multiple locations, or on the day before."""
    multi_location_days = (
        spans.selectExpr(
            "user_id",
            "location",
            "explode(array(first_hour div 24, last_hour div 24)) AS day",
        )
        .filter("day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(count_distinct("location").alias("locations"))
        .filter("locations > 1")
    )
    candidate_days = materialize(
        multi_location_days.selectExpr("user_id", "explode(array(day - 1, day)) AS day")
    )
    return spans.withColumn("day", expr("first_hour div 24")).join(
        candidate_days, ["user_id", "day"], "left_semi"
    )


def _compute_session_deltas(spans: DataFrame) -> DataFrame:
    """Compute the net `change` in open sessions and a `has_event` flag per user, location and timestamp.

    A session is reopened in every later `hour` that it spans, with a null timestamp that sorts first.
    """
    # One step per hour of the session, and a final one for its end.
    steps = spans.selectExpr(
        "*",
        "explode(sequence(first_hour, coalesce(last_hour + 1, first_hour))) AS step",
    )
    return steps.groupBy(
        "user_id",
        "location",
        expr("least(step, last_hour) AS hour"),
        expr(
            "IF(step > last_hour, end_time, IF(step = first_hour, timestamp, NULL)) AS timestamp"
        ),
    ).agg(
        expr(
            "sum(CASE WHEN step > last_hour THEN -1 WHEN step <= last_hour THEN 1 ELSE 0 END) AS change"
        ),
        expr("bool_or(step = first_hour) AS has_event"),
    )


def _running_delta_elsewhere(period_column: str, order_column: str) -> Column:
    """Sum the deltas at the user's other locations, from the start of the period through this row's time."""
    window = Window.partitionBy("user_id", period_column).orderBy(
        asc_nulls_first(order_column)
    )
    return F.sum("change").over(window) - F.sum("change").over(
        window.partitionBy("user_id", period_column, "location")
    )


def _count_open_before_each_second(deltas: DataFrame) -> DataFrame:
    """Count sessions already open at other locations as `carried`, per user, location and second with an event."""
    per_second = deltas.groupBy("user_id", "hour", "second", "location").agg(
        F.sum("change").alias("change"), bool_or("has_event").alias("has_event")
    )
    second_window = (
        Window.partitionBy("user_id", "hour")
        .orderBy(asc_nulls_first("second"))
        .rangeBetween(0, 0)
    )
    num_open = _running_delta_elsewhere("hour", "second") - (
        F.sum("change").over(second_window) - col("change")
    )
    return (
        per_second.withColumn("carried", num_open)
        .filter("has_event")
        .select("user_id", "second", "location", "carried")
    )


def detect_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Find events that occurred while the user had sessions open at other locations, and count those sessions.

    A sweep line adds one at each session start and subtracts one at each end, both per user and per location.
    It runs over per-second totals within each hour and then within each second, so a high-volume hour is
    spread over many tasks. Most days have a single location and are filtered out beforehand.
    """
    event_keys = ["user_id", "timestamp", "location"]
    spans = events.dropna(subset=event_keys).select(
        "log_id", *event_keys, _session_end().alias("end_time")
    )
    spans = spans.withColumns(
        {
            "first_hour": to_time_bucket("timestamp", 60),
            "last_hour": to_time_bucket("end_time", 60),
        }
    )
    spans = materialize(_filter_multi_location_spans(spans))
    deltas = materialize(
        _compute_session_deltas(spans).withColumn(
            "second", to_second_index("timestamp")
        )
    )
    overlaps = (
        deltas.filter("second IS NOT NULL")
        .withColumn("in_second", _running_delta_elsewhere("second", "timestamp"))
        .filter("has_event")
        .join(_count_open_before_each_second(deltas), ["user_id", "second", "location"])
        .selectExpr(*event_keys, "carried + in_second AS open_elsewhere")
        .filter("open_elsewhere > 0")
    )
    return spans.join(overlaps, event_keys).select(
        "log_id", *event_keys, "open_elsewhere"
    )


def merge_sessions(events: DataFrame) -> DataFrame:
    """Merge each user's overlapping or adjacent sessions."""
    sessions = events.withColumn("end_time", _session_end()).filter(
        "end_time IS NOT NULL"
    )
    # A session lasts at least a minute, so sessions that start in the same minute always overlap.
    per_minute = sessions.groupBy("user_id", to_time_bucket("timestamp", 1)).agg(
        F.min("timestamp").alias("start_time"),
        F.max("end_time").alias("end_time"),
        count("*").alias("sessions"),
        count_if(is_exfil()).alias("exfil_actions"),
    )
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_minute.withColumn("after_pause", col("start_time") > max_previous_end)
        .withColumn("stretch", count_if("after_pause").over(user_window))
        .groupBy("user_id", "stretch")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("sessions").alias("sessions"),
            F.sum("exfil_actions").alias("exfil_actions"),
        )
        .drop("stretch")
    )


def detect_overnight_sessions(events: DataFrame) -> DataFrame:
    """Find merged sessions that start strictly before a midnight and end strictly after it."""
    return merge_sessions(events).filter(
        "end_time > CAST(date_add(date(start_time), 1) AS TIMESTAMP_NTZ)"
    )


def _bucket_failed_logins(attempts: DataFrame, max_gap: Column) -> DataFrame:
    """Aggregate failures per user and time bucket, with a `run` number and whether a `login_follows` the last one."""
    is_failure = is_action("FAILED_LOGIN")
    failure_time = when(is_failure, col("timestamp"))
    login_time = when(~is_failure, col("timestamp"))
    buckets = attempts.groupBy("user_id", "slot").agg(
        count_if(is_failure).alias("failures"),
        F.min(failure_time).alias("first_failure"),
        F.max(failure_time).alias("last_failure"),
        F.min(login_time).alias("first_login"),
        F.max(login_time).alias("last_login"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    last_failure = col("last_failure")
    login_in_bucket = col("last_login") > last_failure
    login_in_next_bucket = (
        lead("first_login").over(user_window) <= last_failure + max_gap
    )
    return (
        buckets.withColumn(
            "login_follows", (login_in_bucket | login_in_next_bucket).eqNullSafe(True)
        )
        .filter("failures > 0")
        .withColumn(
            "after_pause",
            col("first_failure") > lag(last_failure).over(user_window) + max_gap,
        )
        .withColumn("run", count_if("after_pause").over(user_window))
    )


def detect_failed_login_bursts(
    events: DataFrame, gap_minutes: int = 10, min_failures: int = 3
) -> DataFrame:
    """Find bursts of failed logins at most `gap_minutes` apart, flagging those followed by a login within that gap.

    Time is bucketed by `gap_minutes`. All failures in a bucket belong to one burst, and a following login falls
    in the burst's last bucket or the next, so only the first and last timestamps of each bucket are needed.
    """
    attempts = events.filter(
        isnotnull("timestamp") & (is_action("FAILED_LOGIN") | is_action("LOGIN"))
    )
    attempts = attempts.withColumn("slot", to_time_bucket("timestamp", gap_minutes))
    burst_window = Window.partitionBy("user_id", "run")
    bursts = _bucket_failed_logins(attempts, minutes_interval(gap_minutes)).select(
        "user_id",
        "slot",
        F.min("first_failure").over(burst_window).alias("start_time"),
        F.max("last_failure").over(burst_window).alias("end_time"),
        F.sum("failures").over(burst_window).alias("failures"),
        max_by("login_follows", "slot").over(burst_window).alias("followed_by_login"),
    )
    return (
        attempts.filter(is_action("FAILED_LOGIN"))
        .join(bursts.filter(f"failures >= {min_failures}"), ["user_id", "slot"])
        .groupBy("user_id", "start_time", "end_time", "failures")
        .agg(
            count_distinct("location").alias("locations"),
            bool_or("followed_by_login").alias("followed_by_login"),
        )
    )
