"""Create the event log table and enforce its primary key as events and corrections are merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from oddhours.operators.activity import (
    daily_activity,
    deduplicate_feed,
    with_null_label,
)
from oddhours.operators.corrections import (
    final_changes,
    invalid_changes,
    upserted_events,
)
from oddhours.operators.joins import join_null_safe, split_by_candidate_keys
from oddhours.operators.quality import key_violations
from oddhours.schemas import DAILY, DAY_KEYS, EVENTS, SCORES
from oddhours.sources.scratch import materialize
from oddhours.sources.table import Table, collect_distinct_dates

_ID_RANGES = 16


class KeyConstraintError(ValueError):
    """Raised when events violate the event log's key constraints."""


def event_table(spark: SparkSession, folder: str) -> Table:
    """Return the event log table in `folder`."""
    return Table(spark, f"{folder}/events", EVENTS, "date")


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event log in `folder`. Raise if it is missing, so a mistyped path isn't mistaken for an empty log."""
    log_table = event_table(spark, folder)
    if not log_table.exists():
        raise FileNotFoundError(f"no table at {log_table.path}")
    return log_table.read()


def daily_table(spark: SparkSession, folder: str) -> Table:
    """Return the daily activity table in `folder`."""
    return Table(spark, f"{folder}/daily", DAILY, "date")


def score_table(spark: SparkSession, folder: str) -> Table:
    """Return the score table in `folder`."""
    return Table(spark, f"{folder}/scores", SCORES, "date")


def quarantine(df: DataFrame, folder: str, name: str, keys: list[str]) -> Table:
    """Append rows to `<folder>/quarantine/<name>`, skipping keys that already exist."""
    table = Table(
        df.sparkSession, f"{folder}/quarantine/{name}", df.schema.toNullable()
    )
    table.append_new(df, keys)
    return table


def prune_by_id_ranges(log_table: Table, incoming_df: DataFrame) -> DataFrame:
    """Read the stored rows within a few ranges covering the incoming `log_id`s. An outlier gets its own range.

    Ids increase in arrival order, so the range filters skip most files.
    """
    if not log_table.exists():
        return log_table.read()
    min_id, max_id = incoming_df.selectExpr("min(log_id)", "max(log_id)").first()
    if min_id is None:
        return log_table.read().limit(0)
    id_bucket = expr(f"log_id div {(max_id - min_id) // _ID_RANGES + 1}")
    ranges = (
        incoming_df.groupBy(id_bucket)
        .agg(F.min("log_id"), F.max("log_id"))
        .dropna()
        .collect()
    )
    return log_table.read().filter(
        " OR ".join(f"log_id >= {low} AND log_id <= {high}" for _, low, high in ranges)
    )


def create_event_log(events: DataFrame, folder: str) -> Table:
    """Create the date-partitioned event log from `events` if it does not already exist.

    Raises `KeyConstraintError` and writes nothing if there is a null or duplicate `log_id` or a null `user_id`.
    """
    log_table = event_table(events.sparkSession, folder)
    if not log_table.exists():
        violations = {
            rule: count
            for rule, count in key_violations(events).first().asDict().items()
            if count
        }
        if violations:
            raise KeyConstraintError(f"refused to load events: {violations}")
        log_table.replace(events, from_files=True)
    return log_table


def get_new_events(feed: DataFrame, folder: str) -> DataFrame:
    """Return deduplicated feed events not yet in the log. Events with a null `user_id` are quarantined instead."""
    quarantine(
        deduplicate_feed(feed.filter("user_id IS NULL")), folder, "feed", ["log_id"]
    )
    # Repartition by log_id so that deduplication and the anti join share one shuffle.
    deduplicated = with_null_label(
        deduplicate_feed(feed.filter("user_id IS NOT NULL").repartition("log_id"))
    )
    return deduplicated.join(
        prune_by_id_ranges(event_table(feed.sparkSession, folder), feed),
        "log_id",
        "left_anti",
    )


def merge_feed(feed: DataFrame, folder: str) -> DataFrame:
    """Merge a batch of feed events into the event log and update the daily activity table.

    Existing events take precedence over incoming ones, and events with a null `user_id` are quarantined.
    Returns the changed daily rows, with their `added_events` and whether they were `inserted` or `updated`.
    """
    log_table = event_table(feed.sparkSession, folder)
    activity_table = daily_table(feed.sparkSession, folder)
    if not activity_table.exists():
        raise ValueError(f"{folder} has no daily table to update; score its log first")
    new_events = materialize(get_new_events(feed, folder))
    affected_days = materialize(
        new_events.groupBy(*DAY_KEYS).agg(F.count("*").alias("added_events"))
    )
    # Distinct counts are not additive, so each affected day is re-aggregated in full.
    candidate_events, _ = split_by_candidate_keys(
        log_table.read(collect_distinct_dates(affected_days)),
        affected_days.select(*DAY_KEYS),
    )
    upserts = materialize(
        join_null_safe(
            daily_activity(candidate_events.unionByName(new_events)),
            affected_days,
            DAY_KEYS,
        )
    )
    # Write the log last: until it contains the events, a rerun treats them as new and repeats the same upsert.
    activity_table.merge(upserts, replacing=upserts.select(*DAY_KEYS), from_files=True)
    log_table.append(new_events, from_files=True)
    return upserts.selectExpr(
        "*", "IF(daily_events > added_events, 'updated', 'inserted') AS outcome"
    )


def apply_changes(log_table: Table, changes: DataFrame) -> None:
    """Atomically apply final upserts and deletes to the event log. `changes` must be materialized."""
    log_table.merge(
        upserted_events(changes),
        changes.select("log_id"),
        prune_by_id_ranges(log_table, changes),
        from_files=True,
    )


def merge_corrections(corrections: DataFrame, folder: str) -> Table:
    """Atomically apply the upserts and deletes in `corrections` to the event log, and quarantine invalid ones."""
    log_table = event_table(corrections.sparkSession, folder)
    quarantine(invalid_changes(corrections), folder, "corrections", ["change_id"])
    apply_changes(log_table, materialize(final_changes(corrections)))
    return log_table
