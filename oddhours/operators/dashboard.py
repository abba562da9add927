"""Datasets for the six dashboard charts. People are keyed by user ID and name, since names are not unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr

from oddhours.functions.exact import to_tenths
from oddhours.functions.labels import is_labelled
from oddhours.functions.signals import score_to_tier
from oddhours.operators.ranking import build_rank_order, top_n

_PERSON_KEYS = ("user_id", "employee_name")


def build_score_timeline(scores: DataFrame) -> DataFrame:
    """Compute the mean score per person and date over labelled days."""
    mean = expr(f"avg({to_tenths('threat_score')}) / 10")
    return (
        scores.filter(is_labelled())
        .groupBy(*_PERSON_KEYS, "date")
        .agg(mean.alias("avg_score"))
    )


def build_access_heatmap(events: DataFrame) -> DataFrame:
    """Count labelled events by their stored weekday and hour."""
    return (
        events.filter(is_labelled())
        .groupBy("day_of_week", "hour_of_day")
        .agg(F.count("*").alias("events"))
    )


def off_hours_by_person(scores: DataFrame) -> DataFrame:
    """Sum off-hours events per person over labelled days."""
    total = F.sum("off_hours_events").alias("total_off_hours_events")
    return scores.filter(is_labelled()).groupBy(*_PERSON_KEYS).agg(total)


def exfil_by_person(scores: DataFrame) -> DataFrame:
    """Sum downloads and exports per person over labelled days."""
    total = expr("sum(downloads + exports)").alias("total_exfil_actions")
    return scores.filter(is_labelled()).groupBy(*_PERSON_KEYS).agg(total)


def workforce_by_tier(scores: DataFrame) -> DataFrame:
    """Return each person's peak score and tier, with the number of distinct users in that tier."""
    peaks = scores.groupBy(*_PERSON_KEYS).agg(
        F.max("threat_score").alias("peak_threat_score")
    )
    # Both sides of the join reuse this small shuffle, so the log is scored only once.
    peaks = peaks.repartition(*_PERSON_KEYS).withColumn(
        "peak_tier", expr(score_to_tier("peak_threat_score"))
    )
    tier_counts = peaks.groupBy("peak_tier").agg(
        count_distinct("user_id").alias("tier_users")
    )
    return peaks.join(broadcast(tier_counts), "peak_tier", "left").select(
        *peaks.columns, "tier_users"
    )


def top_users_by_peak_score(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` people by peak score across all departments, with their labels."""
    peaks = scores.groupBy(*_PERSON_KEYS).agg(
        F.max("threat_score").alias("peak_threat_score"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    )
    return top_n(peaks, build_rank_order("peak_threat_score", *_PERSON_KEYS), count)
