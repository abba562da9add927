"""Verification reports, dashboard datasets and extracts."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.jobs import publish
from oddhours.operators import dashboard, estimates, verification
from oddhours.operators.scoring import compute_report_scores, score_events
from oddhours.plans.common import load_events, load_scores
from oddhours.schemas import SCORE_EXTRACT
from oddhours.session import run_concurrently
from oddhours.sources.scratch import materialize, new_scratch_path
from oddhours.sources.table import store


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event log: counts of events, users and labelled users, and the date range."""
    return verification.profile_log(load_events(spark, data_dir))


def user_peak_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest score and its tier for each user, name and department."""
    return verification.get_peak_scores(load_scores(spark, data_dir))


def top_peak_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest peak scores, to check that known threats rank first."""
    return verification.get_top_peak_scores(load_scores(spark, data_dir))


def population_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores on labelled days with all other days to check class separation."""
    return verification.compute_group_separation(load_scores(spark, data_dir))


def weekly_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly mean scores of labelled and normal days."""
    return verification.compute_weekly_means(load_scores(spark, data_dir))


def verification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load, ranking, separation and escalation reports, and return a pass/fail result for each."""
    events = load_events(spark, data_dir)
    return publish.verify(
        events, compute_report_scores(events), new_scratch_path(spark, "verification")
    )


def _build_score_extract(events: DataFrame) -> DataFrame:
    return materialize(score_events(events).select(SCORE_EXTRACT.names))


def score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted CSV score extract for the dashboard, and read it back with its schema."""
    return publish.export_scores(
        _build_score_extract(load_events(spark, data_dir)),
        new_scratch_path(spark, "export"),
    )


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of each labelled user's score by date."""
    return dashboard.build_score_timeline(load_scores(spark, data_dir))


def access_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of labelled events by weekday and hour."""
    return dashboard.build_access_heatmap(load_events(spark, data_dir))


def off_hours_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of off-hours events per labelled user."""
    return dashboard.off_hours_by_person(load_scores(spark, data_dir))


def exfil_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of downloads and exports per labelled user."""
    return dashboard.exfil_by_person(load_scores(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of the distribution of all users by peak tier."""
    return dashboard.workforce_by_tier(load_scores(spark, data_dir))


def top_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset of the top ten users by peak score, with their labels."""
    return dashboard.top_users_by_peak_score(load_scores(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log and scores as CSV, build the six dashboard datasets from them, and return totals for each."""
    events = load_events(spark, data_dir)
    folder = new_scratch_path(spark, "dashboard")
    log_extract, score_extract = run_concurrently(
        spark,
        lambda: publish.export_events(events, folder, compression="gzip"),
        lambda: publish.export_scores(_build_score_extract(events), folder),
    )
    return publish.refresh_dashboard(log_extract, score_extract, folder)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct users and resources per department and week."""
    daily_sketches = estimates.build_daily_reach_sketches(load_events(spark, data_dir))
    return estimates.estimate_weekly_reach(
        store(daily_sketches, new_scratch_path(spark, "reach")).read()
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's median and upper score percentiles, to assess the fixed tier thresholds."""
    return estimates.compute_score_percentiles(load_scores(spark, data_dir))


def approx_top_exfil_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources that account for at least 0.5% of all downloads and exports, with estimated counts."""
    return estimates.find_frequent_exfil_resources(load_events(spark, data_dir))
