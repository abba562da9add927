"""Shared loaders for the inputs of most queries: events, daily activity and scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddhours.jobs.event_log import read_event_log
from oddhours.operators.activity import daily_activity
from oddhours.operators.scoring import compute_report_scores
from oddhours.sources.inputs import StoredInputs, read_input

Query = Callable[[SparkSession, str], DataFrame]


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `access_logs` input table."""
    return read_input(spark, data_dir, "access_logs")


def load_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log and aggregate it into daily activity."""
    return daily_activity(load_events(spark, data_dir))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log and compute daily scores, omitting the distinct-count columns."""
    return compute_report_scores(load_events(spark, data_dir))


def run_with_store_inputs(
    spark: SparkSession, folder: str, query: Query, data_dir: str | None = None
) -> DataFrame:
    """Run a query against the event log of the store at `folder`."""
    return query(spark, StoredInputs(read_event_log(spark, folder), data_dir))
