"""Queries for machine learning models trained on the event log."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.models.classifier import predict_insider_probability
from oddhours.models.clusters import cluster_users
from oddhours.models.forecast import (
    backtest_summary,
    forecast_escalation,
    weekly_forecasts,
)
from oddhours.models.outliers import find_outlier_days
from oddhours.models.roles import mine_roles
from oddhours.models.surprise import rank_first_accesses
from oddhours.models.weights import learn_weights
from oddhours.plans.common import load_daily_activity, load_events, load_scores
from oddhours.sources.inputs import read_input
from oddhours.sources.published import publish
from oddhours.sources.scratch import new_scratch_path


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit signal weights to the labels and return them alongside the manually configured weights."""
    return learn_weights(load_scores(spark, data_dir))


def insider_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's insider threat probability, with that user held out from training."""
    return predict_insider_probability(load_scores(spark, data_dir))


def escalation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast which users are likely to reach CRITICAL for the first time in the next 14 days."""
    return forecast_escalation(load_scores(spark, data_dir))


def escalation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly forecasts against actual outcomes and write a summary of each week."""
    folder = new_scratch_path(spark, "backtest")
    backtest = publish(
        weekly_forecasts(load_scores(spark, data_dir)), f"{folder}/forecasts"
    )
    publish(backtest_summary(backtest), f"{folder}/summary")
    return backtest


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by working pattern to distinguish night workers and service accounts from outliers."""
    return cluster_users(load_events(spark, data_dir))


def multivariate_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are multivariate outliers for their department, including on features the score ignores."""
    return find_outlier_days(load_daily_activity(spark, data_dir))


def unexpected_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's first-time accesses in the feed by their rarity among similar users."""
    return rank_first_accesses(
        load_events(spark, data_dir), read_input(spark, data_dir, "siem_feed")
    )


def role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a small set of least-privilege roles, with their grants and members."""
    catalog = read_input(spark, data_dir, "resource_catalog")
    return mine_roles(
        load_events(spark, data_dir),
        catalog,
        read_input(spark, data_dir, "role_grants"),
    )
