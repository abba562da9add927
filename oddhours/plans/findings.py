"""Queries for behavioural drift analysis and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.operators import drift, evaluation
from oddhours.operators.activity import aggregate_daily_for_scoring
from oddhours.plans.common import load_daily_activity, load_events, load_scores


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each user first reached MEDIUM, HIGH and CRITICAL, and whether they are flagged."""
    return drift.find_first_tier_crossings(load_scores(spark, data_dir))


def drift_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time for intervention: the days of elevated scores before each user's first HIGH day."""
    return drift.compute_lead_times(load_scores(spark, data_dir))


def drift_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the upward change point in each user's scores, without using a threshold."""
    return drift.detect_change_points(load_scores(spark, data_dir))


def period_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's volume, off-hours events and exfiltration in the final 30 days with earlier days."""
    return drift.compute_period_uplift(load_daily_activity(spark, data_dir))


def late_multi_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each labelled user's multi-location days in the final two weeks."""
    return drift.count_final_multi_location_days(load_scores(spark, data_dir))


def signal_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six signals by how well they separate labelled days from normal days."""
    return evaluation.rank_signals(load_scores(spark, data_dir))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between signals, separately for labelled and normal days."""
    return evaluation.correlate_signals(load_scores(spark, data_dir))


def separation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the lowest labelled peak score and the highest normal peak score."""
    return evaluation.compute_peak_gap(load_scores(spark, data_dir))


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each tier threshold."""
    return evaluation.compute_confusion_matrix(load_scores(spark, data_dir))


def exfil_off_hours_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often exfiltration spikes co-occur with off-hours access on flagged days."""
    return evaluation.compute_exfil_overlap(load_scores(spark, data_dir))


def lookback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest baseline lookback windows of 7, 14 and 28 active days against the labels."""
    return evaluation.backtest_lookbacks(
        aggregate_daily_for_scoring(load_events(spark, data_dir))
    )


def population_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the days flagged by a population baseline and by a per-user baseline, for each department."""
    return evaluation.compare_with_population(load_daily_activity(spark, data_dir))
