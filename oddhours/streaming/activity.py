"""Daily activity aggregations on the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from oddhours.jobs.event_log import daily_table
from oddhours.operators.activity import (
    AGGREGATION_INPUT_COLUMNS,
    TOTAL_AGGREGATIONS,
    as_daily_rows,
    event_totals,
    scoring_totals,
    with_null_label,
)
from oddhours.schemas import DAY_KEYS
from oddhours.streaming.feed import deduplicate_open_day_events
from oddhours.streaming.sinks import append_once, create_batch_writer


def aggregate_closed_days(feed: DataFrame) -> DataFrame:
    """Return an append-mode stream of daily aggregates, each emitted once when its day closes.

    Streaming does not support COUNT DISTINCT, and a set per day could exceed task memory. Instead, each event
    is aggregated once by resource and once by location, and a second aggregation counts those groups.
    """
    unpivot_expr = (
        "stack(2, true, resource_accessed, false, location) AS (is_resource, value)"
    )
    subtotals = (
        with_null_label(
            deduplicate_open_day_events(
                feed,
                *DAY_KEYS,
                *AGGREGATION_INPUT_COLUMNS,
                "location",
                "resource_accessed",
            )
        )
        .selectExpr("*", unpivot_expr)
        .groupBy("day", *DAY_KEYS, "is_resource", "value")
        .agg(*event_totals())
    )
    totals = subtotals.groupBy("day", *DAY_KEYS).agg(
        *(
            expr(f"{agg_func}(IF(is_resource, {name}, NULL)) AS {name}")
            for name, (agg_func, _) in TOTAL_AGGREGATIONS.items()
        ),
        expr("count_if(is_resource AND value IS NOT NULL) AS unique_resources"),
        expr("count_if(NOT is_resource AND value IS NOT NULL) AS unique_locations"),
    )
    return as_daily_rows(totals)


def aggregate_open_days(feed: DataFrame) -> DataFrame:
    """Return an update-mode stream of running daily scoring totals with `last_event`. State is one row per day key."""
    by_day = with_null_label(
        deduplicate_open_day_events(
            feed, *DAY_KEYS, *AGGREGATION_INPUT_COLUMNS, "location"
        )
    ).groupBy("day", *DAY_KEYS)
    totals = by_day.agg(*scoring_totals(), F.max("timestamp").alias("last_event"))
    return as_daily_rows(totals, "several_locations", "last_event")


def record_closed_days(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Append each day's aggregates to the daily table in `folder` when the day closes."""

    def append_batch(days: DataFrame, batch_id: int) -> None:
        append_once(daily_table(days.sparkSession, folder), days, batch_id)

    return create_batch_writer(aggregate_closed_days(feed), append_batch, folder)
