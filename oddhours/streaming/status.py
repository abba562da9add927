"""Incrementally maintain each active user's latest score as events arrive.

Each micro-batch appends one row per user in that batch, and reads keep the latest row per user. Each row
stores the recent days needed for the next score, so users outside the batch are not rescored or rewritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.functions.clock import date_literal
from oddhours.jobs.daily_scoring import DailyHistoryStore
from oddhours.operators.activity import aggregate_daily_for_scoring
from oddhours.operators.baseline import MEASURED_COLUMNS, with_rolling_statistics
from oddhours.operators.joins import join_null_safe
from oddhours.operators.ranking import top_n_per_group
from oddhours.operators.scoring import with_scores
from oddhours.schemas import (
    BIGINT,
    BOOLEAN,
    DAILY,
    DAY_KEYS,
    SCORES,
    build_schema,
    select_fields,
)
from oddhours.sources.table import Table
from oddhours.streaming.activity import aggregate_open_days
from oddhours.streaming.feed import first_open_date
from oddhours.streaming.sinks import create_batch_writer

_STATUS_SCHEMA = select_fields(
    SCORES, ["user_id", "date", "daily_events", "threat_score", "threat_tier"]
)
_DAY_SCHEMA = build_schema(
    *select_fields(DAILY, [*DAY_KEYS, *MEASURED_COLUMNS, "failed_logins"]),
    several_locations=BOOLEAN,
)


def status_table(spark: SparkSession, folder: str) -> Table:
    """Return the user status table, including superseded rows that have not been compacted yet."""
    return Table(
        spark,
        f"{folder}/user_status",
        build_schema(*_STATUS_SCHEMA, days=ArrayType(_DAY_SCHEMA), batch_id=BIGINT),
    )


def _get_latest_per_user(df: DataFrame) -> DataFrame:
    return top_n_per_group(df, ["user_id"], [desc("batch_id")], 1)


def user_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current score for their latest day, flagged `provisional` while that day is open."""
    table = status_table(spark, folder)
    is_open = col("date") >= date_literal(
        date.fromisoformat(table.mark("open_from", date.min.isoformat()))
    )
    return _get_latest_per_user(table.read().drop("days")).select(
        *_STATUS_SCHEMA.names, is_open.alias("provisional")
    )


def _compute_status_updates(
    changed_days_df: DataFrame, status: Table, history: DailyHistoryStore
) -> DataFrame:
    """Recompute the status of users with changed days. A late event for yesterday also affects today's baseline."""
    users_df = changed_days_df.select("user_id").distinct()
    current_status_df = _get_latest_per_user(
        status.read().join(users_df, "user_id", "left_semi")
    )
    initial_history_df = history.opening.read().join(
        users_df.join(status.read(), "user_id", "left_anti"), "user_id", "left_semi"
    )
    history_df = current_status_df.select(inline("days")).unionByName(
        initial_history_df, allowMissingColumns=True
    )
    merged_days_df = join_null_safe(
        history_df, changed_days_df, DAY_KEYS, "left_anti"
    ).unionByName(changed_days_df.select(_DAY_SCHEMA.names))

    config = history.config
    score_exprs = (
        f"IF(earlier_rows >= {config.min_history}, {name}, NULL) AS {name}"
        for name in _STATUS_SCHEMA.names[-2:]
    )
    entry_expr = f"struct(earlier_rows, struct({', '.join(_DAY_SCHEMA.names)}) AS day, {', '.join(score_exprs)})"
    # Only a user's last two dates can still change, so retain those plus the history needed to score them.
    retained_count_expr = f"size(filter(entries, entry -> datediff(entries[0].day.date, entry.day.date) < 2)) + {history.depth}"
    return (
        with_scores(with_rolling_statistics(merged_days_df, config.lookback), config)
        .groupBy("user_id")
        .agg(expr(f"sort_array(collect_list({entry_expr}), false) AS entries"))
        .selectExpr(
            "entries[0] AS latest",
            f"slice(entries.day, 1, {retained_count_expr}) AS days",
        )
        .select("latest.day.*", "latest.threat_score", "latest.threat_tier", "days")
    )


def track_user_status(
    feed: DataFrame,
    stored_events: DataFrame,
    folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
    batches_per_clearing: int = 100,
) -> DataStreamWriter:
    """Maintain the table read by `user_status`. Feed dates already covered by the event log are ignored."""

    def upsert(changed_days_df: DataFrame, batch_id: int) -> None:
        status = status_table(changed_days_df.sparkSession, folder)
        if status.mark("batch_id", -1) < batch_id:
            updates_df = _compute_status_updates(
                changed_days_df,
                status,
                DailyHistoryStore(changed_days_df.sparkSession, folder, config),
            )
            open_from = first_open_date(
                changed_days_df.agg(F.max("last_event")).first()[0]
            ).isoformat()
            commit_metadata = {
                "batch_id": batch_id,
                "open_from": max(open_from, status.mark("open_from", "")),
            }
            status.append(
                updates_df.withColumn("batch_id", lit(batch_id)), **commit_metadata
            )
        if len(status.folders()) > batches_per_clearing:
            status.replace(_get_latest_per_user(status.read()))

    history_end_date = DailyHistoryStore(feed.sparkSession, folder, config).start(
        aggregate_daily_for_scoring(stored_events)
    )
    new_days_df = aggregate_open_days(feed).filter(
        col("date") > date_literal(history_end_date)
    )
    return create_batch_writer(new_days_df, upsert, folder, output_mode="update")
