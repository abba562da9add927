"""Streaming ingestion of the live feed and CSV data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddhours.jobs.csv_load import load_lines
from oddhours.jobs.event_log import prune_by_id_ranges
from oddhours.schemas import STRING, TIMESTAMP, UNLABELLED_EVENTS, build_schema
from oddhours.session import run_concurrently
from oddhours.sources.csv_files import read_csv_lines
from oddhours.sources.table import Table, collect_distinct_dates
from oddhours.streaming.feed import with_status
from oddhours.streaming.sinks import create_batch_writer

RECEIVED_EVENTS = build_schema(*UNLABELLED_EVENTS, received_at=TIMESTAMP, status=STRING)


def live_event_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of timely events written by `ingest_feed`."""
    return Table(spark, f"{folder}/live_events", RECEIVED_EVENTS, "date")


def untimely_event_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of incomplete, future and late events quarantined by `ingest_feed`."""
    return Table(spark, f"{folder}/quarantine/live_events", RECEIVED_EVENTS)


def ingest_feed(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate the feed, writing timely events to the event table and all others to quarantine.

    A duplicate has the same date and status as its original, so it is checked against the same destination.
    No watermark is used, so deliveries may arrive in any order.
    """

    def route_batch(deliveries: DataFrame, _: int) -> None:
        spark = deliveries.sparkSession
        is_timely = deliveries.status == "timely"
        log = live_event_table(spark, folder)
        quarantine = untimely_event_table(spark, folder)
        timely = deliveries.filter(is_timely)
        rejected = deliveries.filter(~is_timely)
        run_concurrently(
            spark,
            lambda: log.append(
                timely.distinct().join(
                    log.read(collect_distinct_dates(timely)), "log_id", "left_anti"
                )
            ),
            lambda: quarantine.append(
                rejected.distinct().join(
                    prune_by_id_ranges(quarantine, rejected), "log_id", "left_anti"
                )
            ),
        )

    return create_batch_writer(with_status(feed), route_batch, folder)


def ingest_csv_lines(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Load a stream of CSV lines into the event log in `folder`.

    Deduplication keys never expire, so they are looked up in the log rather than held in streaming state.
    """
    return create_batch_writer(
        lines, lambda batch, _: load_lines(batch, folder), folder
    )


def ingest_csv_files(
    spark: SparkSession, landing_dir: str, folder: str, files_per_batch: int = 1000
) -> DataStreamWriter:
    """Load CSV files from `landing_dir` into the event log in `folder`. Files must be placed atomically."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    file_stream = spark.readStream.load(
        landing_dir,
        "binaryFile",
        binary_file_schema,
        maxFilesPerTrigger=files_per_batch,
    )

    def load_batch(files: DataFrame, _: int) -> None:
        load_lines(
            read_csv_lines(files.sparkSession, [file.path for file in files.collect()]),
            folder,
        )

    return create_batch_writer(file_stream.select("path"), load_batch, folder)
