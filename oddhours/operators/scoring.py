"""Score user-days with six signals, a 0-100 composite and a tier. Labels never affect a score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from oddhours.config import (
    CRITICAL,
    DEFAULT_CONFIG,
    SIGNALS,
    UNITS_PER_POINT,
    ScoringConfig,
)
from oddhours.functions.exact import to_hundredths
from oddhours.functions.labels import is_labelled
from oddhours.functions.signals import (
    composite_score,
    build_signal_exprs,
    score_to_tier,
)
from oddhours.operators.activity import (
    daily_activity,
    daily_columns,
    aggregate_daily_for_scoring,
)
from oddhours.operators.baseline import baseline_columns, with_rolling_statistics


def with_composite_score(df: DataFrame, config: ScoringConfig) -> DataFrame:
    """Rescale signal columns from hundredths to their output values, and add the composite score and tier."""
    rescaled_signals = {signal: expr(f"{signal} / 100") for signal in SIGNALS}
    scored = df.withColumns(
        {**rescaled_signals, "threat_score": expr(composite_score(config))}
    )
    return scored.withColumn("threat_tier", expr(score_to_tier("threat_score")))


def with_scores(history: DataFrame, config: ScoringConfig) -> DataFrame:
    """Add signals, score and tier to rows that have the columns from `with_rolling_statistics`."""
    signals = history.withColumns(
        {name: expr(sql) for name, sql in build_signal_exprs(config).items()}
    )
    return with_composite_score(signals, config)


def score_days(
    daily: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, *extra_columns: str
) -> DataFrame:
    """Score every daily row that has enough history. Unscored rows still contribute to later baselines.

    All statistics share one window. The result is partitioned by user and is not globally sorted.
    `extra_columns` names additional columns to keep, such as `earlier_rows`.
    """
    history = with_rolling_statistics(daily, config.lookback).filter(
        f"earlier_rows >= {config.min_history}"
    )
    return with_scores(history, config).selectExpr(
        *daily_columns(daily),
        *baseline_columns(),
        *SIGNALS,
        "threat_score",
        "threat_tier",
        *extra_columns,
    )


def score_events(
    events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate raw events into scored user-days. Filter the result, not the events, or baselines will change."""
    return score_days(daily_activity(events), config)


def compute_report_scores(
    events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, *extra_columns: str
) -> DataFrame:
    """Score like `score_events`, but save a shuffle by omitting the two distinct counts most reports do not need."""
    return score_days(aggregate_daily_for_scoring(events), config, *extra_columns)


def with_signal_points(
    scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add each signal's unrounded contribution to the composite score, such as `exfil_points`."""
    return scores.withColumns(
        {
            signal.replace("_score", "_points"): expr(
                f"{weight} * {to_hundredths(signal)} / {UNITS_PER_POINT}"
            )
            for signal, weight in config.signal_units.items()
        }
    )


def user_peaks(scores: DataFrame) -> DataFrame:
    """Return each user's highest score as `peak`, and whether any of their scored days is `labelled`."""
    return scores.groupBy("user_id").agg(
        F.max("threat_score").alias("peak"), bool_or(is_labelled()).alias("labelled")
    )


def get_critical_users(scores: DataFrame) -> DataFrame:
    """Return the `user_id` of every user who has reached the CRITICAL tier."""
    return user_peaks(scores).filter(f"peak >= {CRITICAL}").select("user_id")
