"""Group the findings of all event-level detections into per-user incidents."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from oddhours.functions.clock import minutes_interval, to_time_bucket
from oddhours.operators import movement, sessions, staging
from oddhours.session import run_concurrently

FINDING_KINDS = ("travel", "concurrent", "staging", "burst", "overnight")


def build_findings(
    events: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Run all detections and return each finding's `kind`, user and time range, plus `log_id` for single events."""
    detections = run_concurrently(
        events.sparkSession,
        lambda: movement.detect_impossible_travel(events, sites),
        lambda: sessions.detect_concurrent_sessions(events),
        lambda: staging.detect_exports_after_staging(events, catalog),
        lambda: sessions.detect_failed_login_bursts(events),
        lambda: sessions.detect_overnight_sessions(events),
    )

    def to_findings(kind: str, df: DataFrame) -> DataFrame:
        if "log_id" in df.columns:
            df = df.selectExpr(
                "user_id", "timestamp AS start_time", "timestamp AS end_time", "log_id"
            )
        else:
            df = df.selectExpr(
                "user_id", "start_time", "end_time", "bigint(NULL) AS log_id"
            )
        return df.withColumn("kind", lit(kind))

    return reduce(
        lambda acc, df: acc.union(df), map(to_findings, FINDING_KINDS, detections)
    )


def with_incidents(findings: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Sessionise each user's findings, giving those linked by gaps of at most `gap_hours` the same `incident_start`.

    Findings that start in the same `gap_hours` time bucket are always linked, so the window runs over buckets only.
    """
    bucketed = findings.withColumn("slot", to_time_bucket("start_time", 60 * gap_hours))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("start_time").alias("first"), F.max("end_time").alias("last")
    )
    bucket_window = Window.partitionBy("user_id").orderBy("slot")
    max_previous_end = F.max("last").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_linked = (
        col("first") <= max_previous_end + minutes_interval(60 * gap_hours)
    ).eqNullSafe(True)
    incident_starts = buckets.withColumn(
        "opening", when(~is_linked, col("first"))
    ).select(
        "user_id", "slot", F.max("opening").over(bucket_window).alias("incident_start")
    )
    return bucketed.join(incident_starts, ["user_id", "slot"]).drop("slot")


def summarise_incidents(findings: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarise each incident from `with_incidents` with finding counts by kind and the user's peak score during it."""
    count_columns = [f"{kind}_findings" for kind in FINDING_KINDS]
    incidents = findings.groupBy(
        "user_id", col("incident_start").alias("start_time")
    ).agg(
        F.max("end_time").alias("end_time"),
        *(
            count_if(col("kind") == kind).alias(name)
            for kind, name in zip(FINDING_KINDS, count_columns)
        ),
    )
    incidents = incidents.withColumn(
        "kinds", expr(" + ".join(f"int({name} > 0)" for name in count_columns))
    )
    return (
        incidents.withColumn(
            "day",
            expr(
                "explode(sequence(unix_date(date(start_time)), unix_date(date(end_time))))"
            ),
        )
        .join(
            scores.selectExpr("user_id", "unix_date(date) AS day", "threat_score"),
            ["user_id", "day"],
            "left",
        )
        .groupBy(incidents.columns)
        .agg(F.max("threat_score").alias("peak_threat_score"))
    )
