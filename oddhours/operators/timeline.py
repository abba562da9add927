"""Split each user's events into chunks of bounded size to avoid skewed window partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from oddhours.functions.clock import as_instant
from oddhours.sources.scratch import materialize

ROWS_PER_CHUNK = 1_000_000

EVENT_ORDER = ("timestamp", "log_id")
CHUNK_KEYS = ["user_id", "piece_time", "piece_ids"]

# Six hours, one minute, 100 milliseconds and one microsecond.
_BUCKET_WIDTHS_MICROS = (21_600_000_000, 60_000_000, 100_000, 1)


def with_chunk_keys(
    events: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add the `CHUNK_KEYS` to events with a timestamp. Sorting by these keys puts a user's chunks in event order.

    Most users fit in one chunk. An oversized chunk is split into progressively finer time buckets, and a single
    timestamp into `log_id` ranges. Chunks are derived from counts alone, so finding them shuffles no events.
    """
    micros = unix_micros(as_instant("timestamp"))
    splits = [
        ("piece_time", micros - micros % width) for width in _BUCKET_WIDTHS_MICROS
    ]
    splits.append(("piece_ids", expr(f"log_id div {rows_per_chunk}")))
    df = events.withColumns(dict.fromkeys(CHUNK_KEYS[1:], lit(0).cast("long")))
    for key, finer_bucket in splits:
        oversized = (
            df.groupBy(CHUNK_KEYS)
            .agg((count("*") > rows_per_chunk).alias("is_crowded"))
            .filter("is_crowded")
        )
        oversized = materialize(oversized)
        if oversized.isEmpty():
            break
        df = df.join(oversized, CHUNK_KEYS, "left")
        df = df.withColumn(
            key, when(col("is_crowded"), finer_bucket).otherwise(col(key))
        ).drop("is_crowded")
    return df
