"""Late-data handling, watermarking and deduplication for the live feed.

A day closes one hour after it ends, and an event is timely if the collector received it while its day was
open. Both are derived from the event itself rather than from a watermark, so results do not depend on
micro-batch boundaries. Watermarks finalize days and evict state, and every job sets them so that no timely
event is dropped. This requires first deliveries to arrive in `received_at` order; duplicates may arrive at
any time. `replay.monitor_query` reports rows that the watermark still drops.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from oddhours.functions.clock import as_instant
from oddhours.operators.activity import with_calendar_columns

GRACE_HOURS = 1

_STATUS_SQL = f"""
    CASE WHEN user_id IS NULL OR timestamp IS NULL THEN 'incomplete'
         WHEN timestamp > received_at THEN 'future'
         WHEN received_at >= CAST(date AS TIMESTAMP_NTZ) + INTERVAL '{24 + GRACE_HOURS}' HOUR THEN 'late'
         ELSE 'timely'
    END AS status"""


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["log_id"], return_index=True)
        yield batch.take(first_indices)


def _deduplicate_within_batches(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by `log_id` within each Arrow batch.

    Streaming deduplication shuffles every row by key, so a collector that is stuck resending
    one event would otherwise create a hot key and overload a single task.
    """
    return deliveries.mapInArrow(_deduplicate_arrow_batches, deliveries.schema)


def with_status(feed: DataFrame) -> DataFrame:
    """Add calendar columns and a delivery `status`: incomplete, future, late or timely."""
    return with_calendar_columns(feed, "received_at", _STATUS_SQL)


def filter_timely_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from timely deliveries and add `event_time` for watermarking. Duplicates may remain."""
    timely = (
        with_status(feed)
        .filter("status = 'timely'")
        .select(*dict.fromkeys(("log_id", "timestamp", *columns)))
    )
    return _deduplicate_within_batches(timely).withColumn(
        "event_time", as_instant("timestamp")
    )


def deduplicate_open_day_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate timely events and add a `day` window that the watermark passes exactly when the day closes."""
    return (
        filter_timely_deliveries(feed, *columns)
        .withWatermark("event_time", f"{GRACE_HOURS} hours")
        .withColumn("day", window("event_time", "1 day"))
        .drop("event_time")
        .dropDuplicates(["log_id", "day"])
    )


def first_open_date(max_event_time: datetime) -> date:
    """Return the earliest date that is still open, given the timestamp of the latest timely event."""
    return (max_event_time - timedelta(hours=GRACE_HOURS)).date()
