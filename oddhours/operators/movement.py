"""Detect implausible location changes between a user's consecutive events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from oddhours.functions.clock import minutes_interval
from oddhours.functions.geo import great_circle_km
from oddhours.operators.timeline import (
    EVENT_ORDER,
    CHUNK_KEYS,
    ROWS_PER_CHUNK,
    with_chunk_keys,
)
from oddhours.sources.scratch import materialize

PAIR_COLUMNS = (
    "log_id",
    "user_id",
    "timestamp",
    "location",
    "previous.log_id AS previous_log_id",
    "previous.timestamp AS previous_timestamp",
    "previous.location AS previous_location",
)


def _with_previous_event(
    events: DataFrame, columns: list[str], partition_keys: list[str]
) -> DataFrame:
    """Add the `previous` event struct and the `is_first` and `is_last` flags within each window partition."""
    window = Window.partitionBy(partition_keys).orderBy(*EVENT_ORDER)
    previous = lag(struct(*columns)).over(window)
    is_last = lead("log_id").over(window).isNull()
    return events.withColumns({"previous": previous, "is_last": is_last}).withColumn(
        "is_first", isnull("previous")
    )


def pair_consecutive_events(
    events: DataFrame, condition: Column, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Attach the same user's `previous` event as a struct and return the pairs that satisfy `condition`.

    A window partitioned only by user would send a high-volume service account to one task. Instead, events are
    shuffled once into chunks of bounded size and paired within each chunk. Only the first and last event of
    each chunk need a second pass to pair them across chunk boundaries.
    """
    columns = [column for column in events.columns if column != "user_id"]
    is_boundary = col("is_first") | col("is_last")
    chunk_pairs = _with_previous_event(
        with_chunk_keys(events, rows_per_chunk), columns, CHUNK_KEYS
    )
    candidates = materialize(
        chunk_pairs.filter(is_boundary | condition).drop(*CHUNK_KEYS[1:])
    )
    boundaries = candidates.filter(is_boundary).withColumn(
        "opens_piece", col("is_first")
    )
    cross_chunk_pairs = (
        _with_previous_event(boundaries, columns, ["user_id"])
        .filter("opens_piece")
        .drop("opens_piece")
    )
    return (
        candidates.filter("NOT is_first")
        .union(cross_chunk_pairs)
        .filter(condition)
        .drop("is_first", "is_last")
    )


def detect_rapid_location_changes(
    events: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """Find consecutive events at different locations at most `within_minutes` apart, skipping null locations."""
    located_events = events.select(
        "log_id", "user_id", "timestamp", "location"
    ).dropna()
    location_changed = col("location") != col("previous.location")
    is_rapid = expr("timestamp - previous.timestamp") <= minutes_interval(
        within_minutes
    )
    return pair_consecutive_events(
        located_events, location_changed & is_rapid
    ).selectExpr(*PAIR_COLUMNS)


def detect_impossible_travel(
    events: DataFrame, sites: DataFrame, min_km: float = 50, max_speed_kmh: float = 900
) -> DataFrame:
    """Find consecutive events more than `min_km` apart that imply a speed above `max_speed_kmh`.

    The speed is null for simultaneous events. Events without valid coordinates are skipped.
    """
    valid_sites = sites.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    located_events = (
        events.select("log_id", "user_id", "timestamp", "location")
        .dropna()
        .join(valid_sites, "location")
    )
    distance = great_circle_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    elapsed_hours = expr(
        "double(CAST(timestamp - previous.timestamp AS DECIMAL(20, 6))) / 3600"
    )
    speed = try_divide(distance, elapsed_hours)
    location_changed = col("location") != col("previous.location")
    is_impossible = (
        location_changed
        & (distance > min_km)
        & coalesce(speed > max_speed_kmh, lit(True))
    )
    return pair_consecutive_events(located_events, is_impossible).select(
        *map(expr, PAIR_COLUMNS),
        distance.alias("distance_km"),
        speed.alias("speed_kmh")
    )
