"""Helpers for streaming from a landing directory and replaying stored rows through a streaming job."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from oddhours.session import setting
from oddhours.sources.scratch import new_scratch_path

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_REPORT_INTERVAL_SECONDS = 10

_log = logging.getLogger(__name__)


def read_landing_folder(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a landing directory with an explicit schema."""
    return spark.readStream.schema(schema).parquet(path)


def monitor_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging a warning for each batch in which the watermark dropped rows."""
    last_warned_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId > last_warned_id:
                last_warned_id = progress.batchId
                _log.warning(
                    "batch %d left out %d repeated or out-of-order deliveries for closed days",
                    last_warned_id,
                    dropped,
                )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job on all available data, then stop it."""
    monitor_query(writer.trigger(availableNow=True).start())


def write_landing_batches(
    rows: DataFrame, order_by: str, num_batches: int
) -> Iterator[DataFrame]:
    """Write rows to a landing directory in roughly equal batches, yielding the landing stream after each."""
    spark = rows.sparkSession
    landing_dir = new_scratch_path(rows.sparkSession, "landing")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Collect the bounds as strings so that neither the session's nor Python's time zone can shift them.
    upper_bounds = (
        rows.agg(
            percentile_approx(order_by, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    already_written = lit(False)
    for bound in [*upper_bounds[:-1], None]:
        in_range = (
            lit(True)
            if bound is None
            else col(order_by) <= lit(bound).cast(rows.schema[order_by].dataType)
        )
        rows.filter(in_range & ~already_written).write.mode("append").parquet(
            landing_dir
        )
        already_written = in_range
        yield read_landing_folder(spark, landing_dir, rows.schema)


def _choose_state_partition_count(rows: DataFrame) -> int:
    """Cap shuffle partitions at what the cores or the input can use, since Spark cannot coalesce state partitions."""
    max_parallelism = max(
        rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )
    return min(
        int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING)), max_parallelism
    )


def replay(
    rows: DataFrame,
    order_by: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 2,
) -> None:
    """Replay stored rows through a streaming job in `order_by` order, for a backfill or a test run.

    The job stops after each batch and resumes from its checkpoint, so batches are processed in order
    regardless of file modification times.
    """
    num_partitions = _choose_state_partition_count(rows)
    for stream in write_landing_batches(rows, order_by, num_batches):
        writer = job(stream).trigger(availableNow=True)
        with setting(
            rows.sparkSession, _SHUFFLE_PARTITIONS_SETTING, str(num_partitions)
        ):
            query = writer.start()
        monitor_query(query)
