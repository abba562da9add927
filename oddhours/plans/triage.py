"""Alerts and review queues for analysts."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.config import ScoringConfig
from oddhours.operators import alerts
from oddhours.operators.scoring import compute_report_scores
from oddhours.plans.common import load_events, load_scores
from oddhours.schemas import DAY_KEYS
from oddhours.sources.inputs import read_input


def rolling_score_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score that has a date, with the user's 7-day rolling mean and whether that mean exceeds 40."""
    return alerts.with_rolling_alerts(load_scores(spark, data_dir))


def alert_warning_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling alert's lead time before each user's first CRITICAL day."""
    return alerts.warning_times(rolling_score_alert(spark, data_dir))


def calendar_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out scored days in their department's known busy periods, such as a quarter-end close."""
    scores = load_scores(spark, data_dir).select(
        *DAY_KEYS, "threat_score", "threat_tier"
    )
    return alerts.outside_busy_periods(
        scores, read_input(spark, data_dir, "business_calendar")
    )


def observation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify new users and users returning from long leave, and when each has enough history to be scored."""
    return alerts.spells(load_events(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rolling alerts into cases, excluding new users and busy periods."""
    scores = compute_report_scores(
        load_events(spark, data_dir), ScoringConfig(min_history=alerts.OBSERVATION_DAYS)
    )
    unsuppressed_scores = alerts.outside_busy_periods(
        scores, read_input(spark, data_dir, "business_calendar")
    )
    return alerts.episodes(alerts.with_rolling_alerts(unsuppressed_scores))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten HIGH or CRITICAL scores per department and day, with the dominant signal for each."""
    return alerts.review_queue(load_scores(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 scored days per tier, to check for false positives and negatives."""
    return alerts.sample_by_tier(load_scores(spark, data_dir))
