"""Queries for each stage of the scoring pipeline and the inputs to each signal."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.config import SIGNALS, ScoringConfig
from oddhours.operators import views
from oddhours.operators.activity import deduplicate_feed, aggregate_daily_for_scoring
from oddhours.operators.alerts import OBSERVATION_DAYS
from oddhours.operators.baseline import with_active_day_baseline, with_calendar_baseline
from oddhours.operators.circular_hours import circular_shifts
from oddhours.operators.scoring import (
    compute_report_scores,
    score_events,
    with_signal_points,
)
from oddhours.operators.trusted_baseline import score_against_trusted_days
from oddhours.plans.common import load_daily_activity, load_events, load_scores
from oddhours.schemas import BASELINES, DAY_KEYS
from oddhours.sources.inputs import read_input


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events and add the same calendar columns and flags as the stored log."""
    return deduplicate_feed(read_input(spark, data_dir, "siem_feed"))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and day, with volume, off-hours, exfiltration and access metrics."""
    return load_daily_activity(spark, data_dir)


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-day with means and standard deviations over that user's previous 14 active days."""
    return with_active_day_baseline(load_daily_activity(spark, data_dir))


def calendar_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines over the previous 14 calendar days, so history expires while a user is inactive."""
    return with_calendar_baseline(load_daily_activity(spark, data_dir)).select(
        *DAY_KEYS, "history_rows", *BASELINES
    )


def threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: compute six signals, a 0-100 score and a tier for each user-day after the user's first."""
    return score_events(load_events(spark, data_dir))


def min_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users only from their fifteenth active day, to avoid false positives for new users."""
    config = ScoringConfig(min_history=OBSERVATION_DAYS)
    scores = compute_report_scores(
        load_events(spark, data_dir), config, "earlier_rows AS history_rows"
    )
    return scores.select(
        *DAY_KEYS, "history_rows", *SIGNALS, "threat_score", "threat_tier"
    )


def clean_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score against only the days below HIGH, so a sustained spike does not inflate the baseline."""
    return score_against_trusted_days(
        aggregate_daily_for_scoring(load_events(spark, data_dir))
    )


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily activity and scores as SQL views, and summarise them per department."""
    views.publish_views(load_events(spark, data_dir))
    return views.summarise_departments(spark)


def access_spike_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume signal, based on the z-score of the daily event count, with its inputs."""
    signal_cols = (
        "daily_events",
        "baseline_avg_events",
        "stddev_events",
        "access_spike_score",
    )
    return load_scores(spark, data_dir).select(*DAY_KEYS, *signal_cols)


def off_hours_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the off-hours signal with its inputs: daily off-hours events and their baseline mean."""
    signal_cols = ("off_hours_events", "baseline_off_hours", "off_hours_score")
    return load_scores(spark, data_dir).select(*DAY_KEYS, *signal_cols)


def exfil_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exfiltration signal with its inputs: daily downloads and exports and their baseline mean."""
    signal_cols = ("downloads", "exports", "baseline_exfil", "exfil_score")
    return load_scores(spark, data_dir).select(*DAY_KEYS, *signal_cols)


def time_shift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-shift signal, based on the daily mean hour's deviation from baseline, with its inputs."""
    signal_cols = (
        "avg_login_hour",
        "baseline_avg_hour",
        "stddev_hour",
        "time_shift_score",
    )
    return load_scores(spark, data_dir).select(*DAY_KEYS, *signal_cols)


def multi_location_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location signal, which flags days with more than one location, with its input."""
    return threat_scores(spark, data_dir).select(
        *DAY_KEYS, "unique_locations", "multi_location_score"
    )


def failed_login_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed-login signal, a step function of the daily failure count, with its input."""
    return load_scores(spark, data_dir).select(
        *DAY_KEYS, "failed_logins", "failed_login_score"
    )


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the points contributed by each signal, so analysts can interpret it."""
    scores = load_scores(spark, data_dir).select(*DAY_KEYS, *SIGNALS, "threat_score")
    return with_signal_points(scores).drop(*SIGNALS)


def threat_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the score and tier of each user-day, as a feed for a case-management tool."""
    return load_scores(spark, data_dir).select(*DAY_KEYS, "threat_score", "threat_tier")


def circular_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shift in working hours using circular statistics, to handle activity that spans midnight."""
    return circular_shifts(load_events(spark, data_dir))
