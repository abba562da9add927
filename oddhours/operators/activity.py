"""Aggregate raw events into one row per user and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, count_distinct, lit

from oddhours.functions.clock import calendar_columns
from oddhours.functions.exact import round_half_up
from oddhours.operators.joins import join_null_safe
from oddhours.schemas import DAILY, DAY_KEYS, UNLABELLED_EVENTS

# Totals that support partial aggregation, as column name -> (aggregate function, per-event expression).
TOTAL_AGGREGATIONS = {
    "daily_events": ("sum", "1"),
    "off_hours_events": ("sum", "is_off_hours"),
    "hour_total": ("sum", "hour_of_day"),
    "timed_events": ("sum", "int(hour_of_day IS NOT NULL)"),
    "downloads": ("sum", "int(action_type <=> 'DOWNLOAD')"),
    "exports": ("sum", "int(action_type <=> 'EXPORT')"),
    "deletes": ("sum", "int(action_type <=> 'DELETE')"),
    "failed_logins": ("sum", "int(action_type <=> 'FAILED_LOGIN')"),
    "max_session_min": ("max", "session_duration_min"),
    "is_insider_threat": ("max", "is_insider_threat"),
}

# Event columns that the aggregations require, excluding the label.
AGGREGATION_INPUT_COLUMNS = (
    "is_off_hours",
    "hour_of_day",
    "action_type",
    "session_duration_min",
)


def event_totals() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_AGGREGATIONS` from events."""
    return [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in TOTAL_AGGREGATIONS.items()
    ]


def daily_columns(df: DataFrame) -> list[str]:
    """Return the columns of the daily schema that are present in `df`, in schema order."""
    present = set(df.columns)
    return [name for name in DAILY.names if name in present]


def as_daily_rows(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert daily totals, and any distinct counts, to the daily schema."""
    mean_hour = F.expr(
        f"{round_half_up('try_divide(100D * hour_total, timed_events)')} / 100"
    )
    daily = totals.withColumn("avg_login_hour", mean_hour)
    return daily.selectExpr(*daily_columns(daily), *extra_columns)


def _repartition_by_salted_user(events: DataFrame, share_events: int) -> DataFrame:
    """Repartition by user and salt (`share`). Events with the same user, date and resource get the same salt."""
    num_buckets = ceil(count("*") / share_events).alias("shares")
    skewed_users = events.groupBy("user_id").agg(num_buckets).filter("shares > 1")
    salt = F.expr("pmod(xxhash64(date, resource_accessed), coalesce(shares, 1))")
    joined = join_null_safe(events, broadcast(skewed_users), ["user_id"], "left")
    return joined.withColumn("share", salt).repartition("user_id", "share")


def daily_activity(events: DataFrame, share_events: int = 100_000) -> DataFrame:
    """Compute each user's daily volume, off-hours, exfiltration and access measures, partitioned by user.

    Stored calendar columns are used as is. Events are shuffled once, after a count per user. Skewed users, such
    as service accounts, are salted by date and resource into buckets of about `share_events` events, so only their
    partial aggregates per date, salt and location reach a single task. Distinct values are never collected into sets.
    """
    projected = events.select(
        *DAY_KEYS,
        *AGGREGATION_INPUT_COLUMNS,
        "is_insider_threat",
        "resource_accessed",
        "location",
    )
    # Emit each event twice: under its location for totals, and under a null location so each resource counts once.
    expanded = _repartition_by_salted_user(projected, share_events).withColumn(
        "totalled", F.expr("explode(array(true, false))")
    )
    partial_totals = expanded.groupBy(
        *DAY_KEYS, "share", F.expr("IF(totalled, location, NULL) AS location")
    ).agg(
        *(
            F.expr(f"{agg_func}(IF(totalled, {expr}, NULL)) AS {name}")
            for name, (agg_func, expr) in TOTAL_AGGREGATIONS.items()
        ),
        F.expr("count(DISTINCT IF(totalled, NULL, resource_accessed)) AS resources"),
    )
    grouped_by_day = partial_totals.repartition("user_id").groupBy(*DAY_KEYS)
    totals = grouped_by_day.agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in TOTAL_AGGREGATIONS.items()
        ),
        F.expr("coalesce(sum(resources), 0) AS unique_resources"),
        count_distinct("location").alias("unique_locations"),
    )
    return as_daily_rows(totals)


def scoring_totals() -> list[Column]:
    """Return `event_totals` plus the `several_locations` flag, the only location data that scoring needs.

    The flag compares the min and max 64-bit location hashes, avoiding the shuffle or set of a distinct count.
    """
    location_hash = (
        "IF(location IS NULL, NULL, xxhash64(octet_length(location), location))"
    )
    return [
        *event_totals(),
        F.expr(
            f"(min({location_hash}) < max({location_hash})) IS TRUE AS several_locations"
        ),
    ]


def aggregate_daily_for_scoring(events: DataFrame) -> DataFrame:
    """Aggregate events into daily rows in one shuffle, with `several_locations` instead of the two distinct counts."""
    return as_daily_rows(
        events.groupBy(*DAY_KEYS).agg(*scoring_totals()), "several_locations"
    )


def with_calendar_columns(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the calendar columns so that feed rows match the stored event schema, excluding the label."""
    return feed.withColumns(calendar_columns("timestamp")).selectExpr(
        *UNLABELLED_EVENTS.names, *extra_columns
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed batch, ignoring `received_at`, and add the calendar columns."""
    return with_calendar_columns(feed.drop("received_at").distinct())


def with_null_label(events: DataFrame) -> DataFrame:
    """Add a null label column, since live events are unlabelled."""
    return events.withColumn("is_insider_threat", lit(None).cast("int"))


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return df.filter("date IS NOT NULL")
