"""Purge raw events that are past their retention period, without changing any score.

The library never deletes stored files. Instead, this job writes a new generation of the store whose files
have never contained a purged event. The store's owner is responsible for deleting the old generation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.functions.clock import date_literal
from oddhours.jobs.event_log import event_table, read_event_log
from oddhours.operators.activity import daily_activity
from oddhours.operators.joins import broadcast_if_small
from oddhours.operators.scoring import get_critical_users, score_days
from oddhours.schemas import DAILY, STRING, build_schema
from oddhours.sources.scratch import workspace
from oddhours.sources.table import Table


class EventCountMismatchError(RuntimeError):
    """Raised when the retained and purged event counts do not add up to the source total."""


def summary_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of daily summaries that replace purged events."""
    return Table(spark, f"{folder}/summaries", DAILY)


def hold_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of users on hold, whose events are exempt from purging."""
    return Table(spark, f"{folder}/holds", build_schema(user_id=STRING))


def read_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return a store's daily activity for scoring, covering both purged and retained events."""
    return (
        summary_table(spark, folder)
        .read()
        .union(daily_activity(read_event_log(spark, folder)))
    )


def _count_retained_and_purged(spark: SparkSession, folder: str) -> int:
    purged_count = (
        summary_table(spark, folder).read().agg(F.sum("daily_events")).first()[0]
    )
    return read_event_log(spark, folder).count() + (purged_count or 0)


def purge_expired(
    source: str,
    target: str,
    cases: DataFrame,
    days: int = 30,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> None:
    """Copy a store's event log to `target`, replacing expired events with daily summaries.

    An event is expired if it is dated `days` or more before the log's latest date. Undated events are retained,
    as are all events of users who have been CRITICAL or have an open case. The job is idempotent: every table
    is overwritten from the unmodified source, so it is safe to rerun after an interruption.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError(
            "purged events would stay in the old files; name a new folder as the target"
        )
    spark = cases.sparkSession
    events = read_event_log(spark, source)
    holds = hold_table(spark, target)
    open_case_users = cases.filter("closed_at IS NULL").select("user_id")
    last_date = max(filter(None, event_table(spark, source).dates()), default=date.min)
    is_expired = (datediff(date_literal(last_date), "date") >= days).eqNullSafe(True)
    with workspace(spark) as save:
        # Events expire by user and date, so one daily aggregation serves both the scores and the summaries.
        existing_summaries = summary_table(spark, source).read()
        daily = save(daily_activity(events))
        holds.replace(
            get_critical_users(score_days(existing_summaries.union(daily), config))
            .union(open_case_users)
            .distinct()
        )
        users_on_hold = broadcast_if_small(holds.read())
        new_summaries = daily.filter(is_expired).join(
            users_on_hold, "user_id", "left_anti"
        )
        summary_table(spark, target).replace(
            existing_summaries.unionByName(new_summaries), from_files=True
        )
    exempt_events = events.filter(is_expired).join(
        users_on_hold, "user_id", "left_semi"
    )
    event_table(spark, target).replace(
        events.filter(~is_expired).unionByName(exempt_events), from_files=True
    )

    source_count, target_count = (
        _count_retained_and_purged(spark, folder) for folder in (source, target)
    )
    if source_count != target_count:
        raise EventCountMismatchError(
            f"{source} stands for {source_count} events, but {target} for {target_count}"
        )


def retention_report(
    spark: SparkSession, folder: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each user's hold status, retained and purged event counts, and peak score in a purged store."""
    retained_counts = (
        read_event_log(spark, folder)
        .groupBy("user_id")
        .agg(count("*").alias("kept_events"))
    )
    summaries = summary_table(spark, folder).read().groupBy("user_id")
    purged_counts = summaries.agg(
        F.sum("daily_events").alias("purged_events"), count("*").alias("summary_rows")
    )
    scores = score_days(read_full_history(spark, folder), config)
    return (
        retained_counts.join(purged_counts, "user_id", "full")
        .fillna(0)
        .join(
            hold_table(spark, folder).read().withColumn("on_hold", lit(True)),
            "user_id",
            "left",
        )
        .fillna(False)
        .join(
            scores.groupBy("user_id").agg(
                F.max("threat_score").alias("peak_threat_score")
            ),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "on_hold",
            "kept_events",
            "purged_events",
            "summary_rows",
            "peak_threat_score",
        )
    )
