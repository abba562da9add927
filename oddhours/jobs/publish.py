"""Publish CSV extracts, reports, dashboard datasets and incidents to fixed output paths."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from oddhours.operators import dashboard, incidents, verification
from oddhours.operators.ranking import build_rank_order
from oddhours.operators.scoring import compute_report_scores
from oddhours.schemas import EVENTS, SCORE_EXTRACT
from oddhours.session import run_concurrently
from oddhours.sources.published import publish
from oddhours.sources.scratch import materialize

# The column that each dashboard chart plots.
DASHBOARD_MEASURES = {
    "score_timeline": "avg_score",
    "access_heatmap": "events",
    "off_hours_totals": "total_off_hours_events",
    "exfil_totals": "total_exfil_actions",
    "tier_distribution": "peak_threat_score",
    "top_flagged_users": "peak_threat_score",
}


def publish_all(datasets: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Concurrently overwrite `<folder>/<name>` for each named dataset, and read them back."""
    spark = next(iter(datasets.values())).sparkSession
    published = run_concurrently(
        spark,
        *(partial(publish, df, f"{folder}/{name}") for name, df in datasets.items()),
    )
    return dict(zip(datasets, published))


def export_scores(scores: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/score_extract` with CSV files that, in filename order, are sorted by descending score.

    A global sort scans its input twice, so the scores should come from a stored table.
    """
    sorted_scores = scores.selectExpr(*SCORE_EXTRACT.names).orderBy(
        build_rank_order("threat_score", "user_id", "date")
    )
    return publish(sorted_scores, f"{folder}/score_extract", "csv")


def export_events(
    events: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Overwrite `<folder>/log_extract` with the raw event log as CSV files.

    Uncompressed CSV is about ten times the size of the log. Set a `compression` codec, such as gzip, if
    downstream readers support it; the files are not splittable either way.
    """
    return publish(
        events.selectExpr(*EVENTS.names), f"{folder}/log_extract", "csv", compression
    )


def verify(events: DataFrame, scores: DataFrame, folder: str) -> DataFrame:
    """Write the four verification reports and their check results under `<folder>/reports`; return the results.

    Scores are materialized once, so all reports are consistent. A failed check is recorded but does not raise.
    """
    required_columns = (
        "user_id",
        "employee_name",
        "department",
        "week_number",
        "is_insider_threat",
    )
    scores = materialize(
        scores.select(*required_columns, "threat_score", "threat_tier")
    )
    reports = {
        "log_profile": verification.profile_log(events),
        "top_peak_users": verification.get_top_peak_scores(scores),
        "population_separation": verification.compute_group_separation(scores),
        "weekly_escalation": verification.compute_weekly_means(scores),
    }
    published = publish_all(reports, f"{folder}/reports")
    return publish(
        verification.evaluate_checks(*published.values()), f"{folder}/reports/verdicts"
    )


def refresh_dashboard(
    log_extract: DataFrame, score_extract: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the six datasets under `<folder>/dashboard`, and return each one's row count and control total."""
    # Materialize the scores because five datasets read them and CSV is slow to parse.
    required_columns = (
        "user_id",
        "employee_name",
        "date",
        "is_insider_threat",
        "threat_score",
    )
    scores = materialize(
        score_extract.select(
            *required_columns, "off_hours_events", "downloads", "exports"
        )
    )
    datasets = {
        "score_timeline": dashboard.build_score_timeline(scores),
        "access_heatmap": dashboard.build_access_heatmap(log_extract),
        "off_hours_totals": dashboard.off_hours_by_person(scores),
        "exfil_totals": dashboard.exfil_by_person(scores),
        "tier_distribution": dashboard.workforce_by_tier(scores),
        "top_flagged_users": dashboard.top_users_by_peak_score(scores),
    }
    totals = (
        df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            expr(
                f"round(coalesce(sum({DASHBOARD_MEASURES[name]}), 0D), 6) AS measure_total"
            ),
        )
        for name, df in publish_all(datasets, f"{folder}/dashboard").items()
    )
    return reduce(lambda acc, df: acc.union(df), totals)


def publish_incidents(
    events: DataFrame, catalog: DataFrame, sites: DataFrame, folder: str
) -> DataFrame:
    """Replace `<folder>/incident_findings` and `<folder>/incidents`, and return the incidents."""
    findings = incidents.with_incidents(
        materialize(incidents.build_findings(events, catalog, sites))
    )
    findings = publish(findings, f"{folder}/incident_findings")
    return publish(
        incidents.summarise_incidents(findings, compute_report_scores(events)),
        f"{folder}/incidents",
    )
