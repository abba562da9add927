"""Exactly-once micro-batch writes to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddhours.session import setting
from oddhours.sources.scratch import cached
from oddhours.sources.table import Table


def create_batch_writer(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls `batch_handler` with each non-empty micro-batch and its ID.

    A batch can be replayed after a restart, so `batch_handler` must be idempotent. Checkpoints are stored
    under `folder`. The caller sets the trigger and starts the query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                # Spark disables adaptive query execution in a stateful stream's session, but the downstream
                # batch processing relies on it to split skewed keys and dates.
                with setting(
                    batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
                ):
                    batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def append_once(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it was already committed before a restart."""
    if table.mark("batch_id", -1) < batch_id:
        table.append(batch_df, batch_id=batch_id)
