"""Streaming scoring and alerting.

Baselines use the same history store as the daily batch job, so both share all scoring code.
Each job bootstraps that history from the stored log and ignores feed dates that the log already covers.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import DataStreamWriter

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.functions.clock import date_literal
from oddhours.jobs.daily_scoring import DailyHistoryStore
from oddhours.jobs.event_log import score_table
from oddhours.operators.activity import drop_null_dates, aggregate_daily_for_scoring
from oddhours.operators.alerts import ALERT_DAYS, with_rolling_alerts
from oddhours.operators.scoring import score_days
from oddhours.schemas import (
    BOOLEAN,
    DAY_KEYS,
    DOUBLE,
    SCORES,
    build_schema,
    select_fields,
)
from oddhours.sources.scratch import cached
from oddhours.sources.table import Table, collect_distinct_dates
from oddhours.streaming.activity import aggregate_closed_days
from oddhours.streaming.sinks import append_once, create_batch_writer

_SCORE_COLUMNS = [*DAY_KEYS, "threat_score"]

ROLLING_SCORES = build_schema(
    *select_fields(SCORES, _SCORE_COLUMNS), rolling_score=DOUBLE, alert=BOOLEAN
)


def rolling_score_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of all live scores and their rolling means, whether or not they raised an alert."""
    return Table(spark, f"{folder}/rolling_scores", ROLLING_SCORES, "date")


def alert_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of raised alerts."""
    return Table(spark, f"{folder}/alerts", ROLLING_SCORES)


def _filter_after_date(rows: DataFrame, cutoff: date, days: int = 0) -> DataFrame:
    return rows.filter(datediff("date", date_literal(cutoff)) > days)


def _score_batch(
    folder: str, config: ScoringConfig, days: DataFrame, batch_id: int
) -> list[date]:
    """Add closed days to the history and their scores to the score table; return their dates."""
    history = DailyHistoryStore(days.sparkSession, folder, config)
    dates = collect_distinct_dates(days)
    history.record(days, dates)
    append_once(
        score_table(days.sparkSession, folder),
        history.scores(min(dates), max(dates)),
        batch_id,
    )
    return dates


def score_closed_days(
    feed: DataFrame,
    stored_events: DataFrame,
    folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataStreamWriter:
    """Append each day's scores to the score table in `folder` when the day closes."""
    cutoff = DailyHistoryStore(feed.sparkSession, folder, config).start(
        aggregate_daily_for_scoring(stored_events)
    )
    return create_batch_writer(
        _filter_after_date(aggregate_closed_days(feed), cutoff),
        partial(_score_batch, folder, config),
        folder,
    )


def raise_alerts(
    feed: DataFrame,
    stored_events: DataFrame,
    folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataStreamWriter:
    """Score days as they close, store their rolling means and append each alert to the alert table exactly once.

    The first rolling windows overlap the stored log, so its most recent days are scored up front.
    """
    stored_scores = Table(
        feed.sparkSession,
        f"{folder}/stored_scores",
        select_fields(SCORES, _SCORE_COLUMNS),
    )
    with cached(
        aggregate_daily_for_scoring(drop_null_dates(stored_events))
    ) as stored_days:
        cutoff = DailyHistoryStore(feed.sparkSession, folder, config).start(stored_days)
        if not stored_scores.exists():
            stored_scores.replace(
                _filter_after_date(
                    score_days(stored_days, config), cutoff, 1 - ALERT_DAYS
                )
            )

    def process_batch(days: DataFrame, batch_id: int) -> None:
        spark = days.sparkSession
        dates = _score_batch(folder, config, days, batch_id)
        scores = score_table(spark, folder)
        rolling_scores = rolling_score_table(spark, folder)
        lookback_scores = scores.read(
            day for day in scores.dates() if min(dates) - day < timedelta(ALERT_DAYS)
        )
        rolling_means = with_rolling_alerts(
            lookback_scores.select(_SCORE_COLUMNS).union(stored_scores.read())
        )
        append_once(
            rolling_scores,
            rolling_means.filter(col("date") >= date_literal(min(dates))),
            batch_id,
        )
        append_once(
            alert_table(spark, folder),
            rolling_scores.read(dates).filter("alert"),
            batch_id,
        )

    return create_batch_writer(
        _filter_after_date(aggregate_closed_days(feed), cutoff), process_batch, folder
    )
