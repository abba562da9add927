"""Queries for ingesting the event log and maintaining the log and score tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddhours.functions.clock import date_literal
from oddhours.jobs import (
    csv_load,
    daily_scoring,
    event_log,
    nightly,
    rescore,
    retention,
)
from oddhours.jobs.analysis import run_analysis
from oddhours.jobs.publish import export_events
from oddhours.jobs.sql import run_statement
from oddhours.operators.activity import daily_activity
from oddhours.operators.baseline import history_order
from oddhours.operators.quality import audit
from oddhours.operators.ranking import with_global_row_number
from oddhours.operators.views import FLAGGED_DAY_ACTIONS_SQL
from oddhours.plans import scoring
from oddhours.plans.common import load_events, run_with_store_inputs
from oddhours.schemas import DAY_KEYS
from oddhours.session import run_concurrently
from oddhours.sources.inputs import read_input
from oddhours.sources.scratch import materialize, new_scratch_path
from oddhours.streaming.health import compute_source_health


def _create_scored_store(spark: SparkSession, data_dir: str) -> str:
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "store")
    run_concurrently(
        spark,
        lambda: event_log.create_event_log(events, folder),
        lambda: rescore.store_scores(events, folder),
    )
    return folder


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the date-partitioned event log twice to exercise idempotency, and read it back."""
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "log")
    event_log.create_event_log(events, folder)
    return event_log.create_event_log(events, folder).read()


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key constraint violations, inconsistent flags and data quality issues that distort scores."""
    return audit(load_events(spark, data_dir), read_input(spark, data_dir, "siem_feed"))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported CSV lines into a new event table, quarantining invalid lines, and read it back."""
    folder = new_scratch_path(spark, "csv-load")
    csv_load.load_lines(read_input(spark, data_dir, "log_csv_lines"), folder)
    return event_log.event_table(spark, folder).read()


def csv_import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each CSV file on an all-or-nothing basis and report validation errors per file."""
    lines = read_input(spark, data_dir, "log_csv_lines")
    return csv_load.import_whole_files(lines, new_scratch_path(spark, "csv-import"))


def csv_to_score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: load CSV lines, validate, score, verify, export, and read the extract back."""
    lines = read_input(spark, data_dir, "log_csv_lines")
    return run_analysis(lines, new_scratch_path(spark, "analysis"))


def incremental_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each of the log's last three dates, and return the score table."""
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "daily-job")
    last_date = daily_scoring.get_latest_date(events)
    if last_date:
        run_dates = [last_date - timedelta(days_ago) for days_ago in (2, 1, 0)]
        historical_events = events.filter(col("date") < date_literal(run_dates[0]))
        daily_scoring.DailyHistoryStore(spark, folder).start(
            daily_activity(historical_events)
        )
        for run_date in run_dates:
            daily_scoring.score_date(events, run_date, folder)
    return event_log.score_table(spark, folder).read()


def feed_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored log and daily table, and return the changed daily rows."""
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "feed-merge")
    run_concurrently(
        spark,
        lambda: event_log.create_event_log(events, folder),
        lambda: event_log.daily_table(spark, folder).replace(daily_activity(events)),
    )
    return event_log.merge_feed(read_input(spark, data_dir, "siem_feed"), folder)


def log_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upserts and deletes in `log_corrections` to a stored log, and read back the result."""
    folder = new_scratch_path(spark, "corrections")
    event_log.create_event_log(load_events(spark, data_dir), folder)
    return event_log.merge_corrections(
        read_input(spark, data_dir, "log_corrections"), folder
    ).read()


def correction_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores, recompute those affected by `log_corrections`, and return the changed scores."""
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "rescore")
    rescore.store_scores(events, folder)
    return rescore.repair_scores(
        events, read_input(spark, data_dir, "log_corrections"), folder
    )


def late_event_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving feed events into previously scored days, and return the changed scores."""
    return rescore.absorb_late_events(
        read_input(spark, data_dir, "siem_feed"), _create_scored_store(spark, data_dir)
    )


def csv_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as standard CSV, import it into a new event table, and read it back."""
    export_dir = new_scratch_path(spark, "log-export")
    import_dir = new_scratch_path(spark, "log-import")
    export_events(load_events(spark, data_dir), export_dir)
    csv_load.import_export(spark, f"{export_dir}/log_extract", import_dir)
    return event_log.read_event_log(spark, import_dir)


def loaded_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines into a stored log, and return that store's scores ordered by user and date."""
    folder = new_scratch_path(spark, "loaded-log")
    event_log.create_event_log(load_events(spark, data_dir), folder)
    csv_load.load_lines(read_input(spark, data_dir, "log_csv_lines"), folder)
    scores = run_with_store_inputs(spark, folder, scoring.threat_scores).select(
        *DAY_KEYS, "daily_events", "threat_score", "threat_tier"
    )
    return with_global_row_number(
        materialize(scores), [col("user_id"), *history_order()]
    ).orderBy("position")


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log and query it with SQL for users' actions on their HIGH and CRITICAL days."""
    folder = new_scratch_path(spark, "sql")
    event_log.create_event_log(load_events(spark, data_dir), folder)
    return run_statement(spark, folder, FLAGGED_DAY_ACTIONS_SQL)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and corrections into a scored store, and return the raised, retained and withdrawn alerts."""
    feed, corrections = (
        read_input(spark, data_dir, name) for name in ("siem_feed", "log_corrections")
    )
    return nightly.refresh(
        _create_scored_store(spark, data_dir), feed, corrections
    ).read()


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored log's expired events with daily aggregates, and return a per-user retention report."""
    source_dir = new_scratch_path(spark, "full-log")
    target_dir = new_scratch_path(spark, "retained-log")
    event_log.create_event_log(load_events(spark, data_dir), source_dir)
    retention.purge_expired(
        source_dir, target_dir, read_input(spark, data_dir, "watch_cases")
    )
    return retention.retention_report(spark, target_dir)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's duplicates, invalid events, latency and gaps per location and day."""
    return compute_source_health(read_input(spark, data_dir, "siem_feed"))
