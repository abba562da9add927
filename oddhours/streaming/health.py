"""Per-location feed health metrics, used to distinguish collector failures from user inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
)

from oddhours.functions.clock import interval_to_microseconds, to_second_index
from oddhours.operators.joins import join_null_safe
from oddhours.sources.scratch import materialize
from oddhours.streaming.feed import with_status

_STATUSES = ("timely", "late", "future", "incomplete")
_PERCENTILES = (50, 99)
_SOURCE_DAY_KEYS = ["location", "received_date"]
_BUCKETS_PER_DOUBLING = 256


def _compute_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact delay percentiles by locating each in a log-scale histogram and sorting only its bucket."""
    delays = events.filter("status IN ('timely', 'late')").selectExpr(
        *_SOURCE_DAY_KEYS,
        "delay",
        f"floor(log2(delay + 1) * {_BUCKETS_PER_DOUBLING}) AS band",
    )
    window = Window.partitionBy(_SOURCE_DAY_KEYS)
    bucket_keys = [*_SOURCE_DAY_KEYS, "band"]
    target_buckets = (
        delays.groupBy(bucket_keys)
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "below": F.sum("count").over(window.orderBy("band")) - col("count"),
            }
        )
        .withColumn("percent", explode(lit(list(_PERCENTILES))))
        .withColumn("wanted", expr("(percent * total + 99) div 100 - below"))
        .filter("wanted BETWEEN 1 AND count")
        .select(*bucket_keys, "percent", "wanted")
    )
    return (
        join_null_safe(delays, target_buckets, bucket_keys)
        .groupBy(*_SOURCE_DAY_KEYS, "percent", "wanted", "delay")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(*_SOURCE_DAY_KEYS, "percent").orderBy("delay")
            ),
        )
        .filter("reached >= wanted")
        .groupBy(_SOURCE_DAY_KEYS)
        .agg(
            *(
                expr(f"min(IF(percent = {p}, delay, NULL)) / 1e6 AS p{p}_delay_sec")
                for p in _PERCENTILES
            )
        )
    )


def _compute_max_receipt_gaps(events: DataFrame) -> DataFrame:
    """Compute the longest gap before an arrival in stages: within each second, within each day, then across days."""
    spans = events.groupBy(
        *_SOURCE_DAY_KEYS, to_second_index("received_at").alias("second"), "received_at"
    ).agg(
        *map(
            expr,
            ("received_at AS first", "received_at AS last", "bigint(NULL) AS silence"),
        )
    )

    def with_gaps(spans: DataFrame, *keys: str) -> DataFrame:
        gap = interval_to_microseconds(
            col("first") - lag("last").over(Window.partitionBy(*keys).orderBy("first"))
        )
        return spans.withColumn("silence", greatest("silence", gap))

    for group_keys in ([*_SOURCE_DAY_KEYS, "second"], _SOURCE_DAY_KEYS):
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        spans = (
            with_gaps(spans, *group_keys)
            .groupBy(group_keys)
            .agg(*bounds, F.max("silence").alias("silence"))
        )
    return with_gaps(spans, "location").selectExpr(
        *_SOURCE_DAY_KEYS, "silence / 1e6 AS longest_silence_sec"
    )


def compute_source_health(feed: DataFrame) -> DataFrame:
    """Compute health metrics per location and received date for a batch of deliveries.

    Includes counts before and after deduplication, counts by status, delay percentiles and the longest arrival gap.
    """
    events = materialize(
        with_status(feed)
        .groupBy(
            "log_id",
            "location",
            "received_at",
            "status",
            interval_to_microseconds(expr("received_at - timestamp")).alias("delay"),
        )
        .agg(count("*").alias("deliveries"))
        .withColumn("received_date", col("received_at").cast("date"))
    )
    counts = events.groupBy(_SOURCE_DAY_KEYS).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("events"),
        *(count_if(col("status") == status).alias(status) for status in _STATUSES),
    )
    counts_with_delays = join_null_safe(
        counts, _compute_delay_percentiles(events), _SOURCE_DAY_KEYS, "left"
    )
    return join_null_safe(
        counts_with_delays, _compute_max_receipt_gaps(events), _SOURCE_DAY_KEYS
    )
