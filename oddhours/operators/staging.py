"""Detect data staging before exfiltration: exports that follow off-hours downloads of sensitive resources.

A range join of exports to earlier downloads would be quadratic for a high-volume user. Instead, the lookback
window is split into three parts: the start of the export's own hour, full hours, and the end of the
oldest hour. Full hours come from hourly totals. For the oldest hour, every download is emitted a second time
at its expiry time, which falls in the export's own hour. That hour is split in the same way, into full
seconds and the timestamps in the export's own second, so a high-volume hour is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from oddhours.functions.clock import minutes_interval, to_second_index
from oddhours.functions.labels import is_action
from oddhours.operators.access import filter_sensitive_events
from oddhours.sources.scratch import materialize

_DOWNLOAD_KINDS = ("staged", "expiring")


def _aggregate_by_timestamp(
    downloads: DataFrame, exports: DataFrame, lookback: Column
) -> DataFrame:
    """Count `exports`, `staged` downloads and `expiring` downloads per user and timestamp.

    Both kinds of download also get their first and last original download times.
    """
    timestamp = col("timestamp")
    entries = (
        exports.select("user_id", timestamp, lit("exports").alias("kind"))
        .union(downloads.select("user_id", timestamp, lit("staged")))
        .union(downloads.select("user_id", timestamp + lookback, lit("expiring")))
    )
    counts = (
        count_if(col("kind") == kind).alias(kind)
        for kind in (*_DOWNLOAD_KINDS, "exports")
    )
    download_times = {"staged": timestamp, "expiring": timestamp - lookback}
    bounds = {
        f"{bound}_{kind}": when(col(kind) > 0, download_times[kind])
        for kind in _DOWNLOAD_KINDS
        for bound in ("first", "last")
    }
    return (
        entries.groupBy("user_id", timestamp)
        .agg(*counts)
        .withColumns({"second": to_second_index("timestamp"), **bounds})
    )


def _totals(kind: str) -> list[Column]:
    return [F.sum(kind), F.min(f"first_{kind}"), F.max(f"last_{kind}")]


def _roll_up(df: DataFrame, period_column: str) -> DataFrame:
    """Roll up the columns of `_aggregate_by_timestamp` to a coarser period for each user."""
    aggregates = [*_totals("staged"), *_totals("expiring"), F.sum("exports")]
    column_names = (
        f"{prefix}{kind}"
        for kind in _DOWNLOAD_KINDS
        for prefix in ("", "first_", "last_")
    )
    return (
        df.groupBy("user_id", period_column)
        .agg(*aggregates)
        .toDF("user_id", period_column, *column_names, "exports")
    )


def _aggregate_downloads_over(window: WindowSpec, kind: str) -> Column:
    """Return a struct of the window's download `count` (null for an empty frame) and `first` and `last` times."""
    return struct(
        *(
            agg.over(window).alias(name)
            for agg, name in zip(_totals(kind), ("count", "first", "last"))
        )
    )


def _aggregate_partial_period(
    df: DataFrame, period_column: str, order_column: str
) -> DataFrame:
    """Return rows with exports, adding `in_<period_column>`: the period's downloads staged earlier and expiring later."""
    preceding, following = (
        Window.partitionBy("user_id", period_column)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc(order_column), desc(order_column))
    )
    aggregates = array(
        _aggregate_downloads_over(preceding, "staged"),
        _aggregate_downloads_over(following, "expiring"),
    )
    return df.withColumn(f"in_{period_column}", aggregates).filter("exports > 0")


def _aggregate_full_hours(per_second: DataFrame, within_hours: int) -> DataFrame:
    """For each user and hour, aggregate the downloads strictly between the oldest hour and this one as `middle`."""
    # Ordering in half-hour units lets the frame exclude both endpoints even when it is empty.
    window = (
        Window.partitionBy("user_id")
        .orderBy(2 * col("hour"))
        .rangeBetween(1 - 2 * within_hours, -1)
    )
    return _roll_up(per_second, "hour").select(
        "user_id", "hour", _aggregate_downloads_over(window, "staged").alias("middle")
    )


def detect_exports_after_staging(
    events: DataFrame, catalog: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Find exports with staging downloads in the preceding `within_hours`, with the download count and time range."""
    is_export = is_action("EXPORT")
    is_off_hours_download = is_action("DOWNLOAD") & (col("is_off_hours") == 1)
    columns = ["log_id", "user_id", "timestamp", "resource_accessed"]
    candidates = events.filter(
        isnotnull("timestamp") & (is_export | is_off_hours_download)
    )
    candidates = materialize(candidates.select(*columns, "action_type"))
    exports = candidates.filter(is_export)
    downloads = filter_sensitive_events(candidates.filter(~is_export), catalog)
    per_timestamp = materialize(
        _aggregate_by_timestamp(downloads, exports, minutes_interval(60 * within_hours))
    )
    per_second = _roll_up(per_timestamp, "second").withColumn(
        "hour", expr("second div 3600")
    )
    full_period_totals = (
        _aggregate_partial_period(per_second, "hour", "second")
        .join(_aggregate_full_hours(per_second, within_hours), ["user_id", "hour"])
        .select("user_id", "second", "in_hour", "middle")
    )
    expiring_now_sql = (
        "struct(expiring AS count, first_expiring AS first, last_expiring AS last)"
    )
    staging_totals = (
        _aggregate_partial_period(per_timestamp, "second", "timestamp")
        .join(full_period_totals, ["user_id", "second"])
        .withColumn(
            "parts", expr(f"in_second || in_hour || array(middle, {expiring_now_sql})")
        )
        .selectExpr(
            "user_id",
            "timestamp",
            "aggregate(parts, 0L, (total, part) -> total + coalesce(part.count, 0)) AS staged_downloads",
            "array_min(parts.first) AS first_staged_at",
            "array_max(parts.last) AS last_staged_at",
        )
        .filter("staged_downloads > 0")
    )
    matched_exports = exports.join(staging_totals, ["user_id", "timestamp"])
    return matched_exports.select(
        *columns, "staged_downloads", "first_staged_at", "last_staged_at"
    )
