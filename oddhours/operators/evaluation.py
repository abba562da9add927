"""Evaluate how well signals, thresholds and baselines separate labelled users from normal users."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, try_divide

from oddhours.config import (
    CRITICAL,
    DEFAULT_CONFIG,
    HIGH,
    MEDIUM,
    SIGNAL_MAXIMA,
    SIGNALS,
    UNITS_PER_POINT,
    ScoringConfig,
)
from oddhours.functions.exact import to_hundredths, to_tenths, widen_integer
from oddhours.functions.labels import is_labelled, label_group_name
from oddhours.operators.activity import drop_null_dates
from oddhours.operators.baseline import with_rolling_statistics
from oddhours.operators.ranking import build_rank_order, top_n
from oddhours.operators.scoring import user_peaks, with_scores
from oddhours.sources.scratch import materialize


def rank_signals(scores: DataFrame) -> DataFrame:
    """Rank signals by the gap between their means on labelled and normal days, relative to each signal's maximum."""
    signal_structs = ", ".join(
        f"struct('{signal}' AS signal, {UNITS_PER_POINT // maximum} AS worth,"
        f" sum({to_hundredths(signal)}) FILTER (WHERE labelled) AS insider_sum,"
        f" sum({to_hundredths(signal)}) FILTER (WHERE NOT labelled) AS normal_sum)"
        for signal, maximum in SIGNAL_MAXIMA.items()
    )
    totals = scores.withColumn("labelled", is_labelled()).selectExpr(
        "count_if(labelled) AS insider_days",
        "count_if(NOT labelled) AS normal_days",
        f"array({signal_structs}) AS sums",
    )
    # All six gaps share one denominator, so equal gaps produce identical doubles.
    gap_numerator = f"worth * ({widen_integer('insider_sum')} * normal_days - {widen_integer('normal_sum')} * insider_days)"
    gaps = totals.selectExpr("insider_days", "normal_days", "inline(sums)").selectExpr(
        "signal",
        "try_divide(insider_sum, 100 * insider_days) AS avg_insider",
        "try_divide(normal_sum, 100 * normal_days) AS avg_normal",
        f"try_divide(double({gap_numerator}), {UNITS_PER_POINT}D * insider_days * normal_days) AS gap",
    )
    return top_n(gaps, build_rank_order("gap", "signal"), len(SIGNALS)).select(
        *gaps.columns, "place"
    )


def correlate_signals(scores: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of signals for labelled and normal days; null if a signal is constant."""
    pairs = list(combinations(sorted(SIGNALS), 2))
    # Sums of integer hundredths are exact, so the results do not depend on partitioning.
    scaled = scores.select(
        label_group_name(is_labelled()),
        *(expr(f"rint({s} * 100) AS {s}") for s in SIGNALS),
    )

    def comoment(a: str, b: str) -> str:
        return f"double(count(*) * {widen_integer(f'sum({a} * {b})')} - {widen_integer(f'sum({a})')} * {widen_integer(f'sum({b})')})"

    def scaled_variance(a: str) -> str:
        return f"IF(min({a}) < max({a}), {comoment(a, a)}, NULL)"

    pair_structs = ", ".join(
        f"struct('{a}' AS signal_a, '{b}' AS signal_b, count(*) AS scored_rows,"
        f" try_divide({comoment(a, b)}, sqrt({scaled_variance(a)} * {scaled_variance(b)})) AS correlation)"
        for a, b in pairs
    )
    correlations = scaled.groupBy("user_group").agg(
        expr(f"array({pair_structs}) AS pairs")
    )
    return correlations.selectExpr("user_group", "inline(pairs)")


def compute_peak_gap(scores: DataFrame) -> DataFrame:
    """Compute the lowest labelled peak minus the highest normal peak, in points and standard deviations of all peaks."""
    peak = widen_integer(to_tenths("peak"))
    scaled_variance = (
        f"double(count(*) * sum({peak} * {peak}) - sum({peak}) * sum({peak}))"
    )
    peak_stats = user_peaks(scores).selectExpr(
        "min(peak) FILTER (WHERE labelled) AS min_insider_peak",
        "max(peak) FILTER (WHERE NOT labelled) AS max_normal_peak",
        f"sqrt(try_divide({scaled_variance}, 1D * count(*) * (count(*) - 1))) / 10 AS peak_stddev",
    )
    return peak_stats.selectExpr(
        "min_insider_peak",
        "max_normal_peak",
        "round(min_insider_peak - max_normal_peak, 1) AS gap_points",
        "peak_stddev",
        "try_divide(gap_points, peak_stddev) AS gap_stddevs",
    )


def compute_confusion_matrix(
    scores: DataFrame, thresholds: tuple[int, ...] = (MEDIUM, HIGH, CRITICAL)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold, classifying users by peak score."""
    threshold_structs = ", ".join(
        f"struct({threshold} AS threshold,"
        f" count_if(labelled AND peak >= {threshold}) AS true_positives,"
        f" count_if(NOT labelled AND peak >= {threshold}) AS false_positives,"
        f" count_if(labelled AND peak < {threshold}) AS false_negatives,"
        f" count_if(NOT labelled AND peak < {threshold}) AS true_negatives)"
        for threshold in thresholds
    )
    counts = (
        user_peaks(scores)
        .selectExpr(f"array({threshold_structs}) AS counts")
        .selectExpr("inline(counts)")
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
    )


def compute_exfil_overlap(scores: DataFrame, threshold: int = HIGH) -> DataFrame:
    """Compute the fraction of flagged days that have both an exfiltration spike and off-hours events."""
    is_flagged = f"threat_score >= {threshold}"
    counts = scores.selectExpr(
        f"count_if({is_flagged}) AS flagged_days",
        f"count_if({is_flagged} AND exfil_score > 1 AND off_hours_events > 0) AS overlap_days",
    )
    return counts.withColumn(
        "overlap_share", try_divide("overlap_days", "flagged_days")
    )


def backtest_lookbacks(
    daily: DataFrame,
    lookbacks: tuple[int, ...] = (7, 14, 28),
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute detection counts at the CRITICAL threshold and the ROC AUC of peak scores for each lookback.

    AUC is computed from a histogram of peak scores with 0.1-point bins, avoiding pairwise user comparisons.
    """
    history = with_rolling_statistics(daily, *lookbacks).filter(
        f"earlier_rows >= {config.min_history}"
    )
    user_peaks = (
        with_scores(history, config)
        .groupBy("lookback", "user_id")
        .agg(
            F.max("threat_score").alias("peak"),
            bool_or(is_labelled()).alias("labelled"),
            expr(f"count_if(threat_score >= {CRITICAL}) AS critical_rows"),
        )
    )
    # A placeholder row with a null label keeps each lookback in the result even if no users are scored.
    placeholders = daily.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(str, lookbacks))})) AS lookback"
    )
    histogram = (
        user_peaks.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("lookback", "peak")
        .agg(
            expr("count_if(labelled) AS labelled"),
            expr("count_if(NOT labelled) AS normal"),
            expr("coalesce(sum(critical_rows), 0) AS critical_rows"),
        )
        .withColumn(
            "normal_so_far",
            F.sum("normal").over(Window.partitionBy("lookback").orderBy("peak")),
        )
    )
    return histogram.groupBy("lookback").agg(
        expr("sum(critical_rows) AS critical_rows"),
        expr(f"sum(IF(peak >= {CRITICAL}, labelled, 0)) AS true_positives"),
        expr(f"sum(IF(peak >= {CRITICAL}, normal, 0)) AS false_positives"),
        expr(f"sum(IF(peak < {CRITICAL}, labelled, 0)) AS false_negatives"),
        expr(
            "try_divide(sum(labelled * (normal_so_far - normal / 2)), 1D * sum(labelled) * sum(normal)) AS auc"
        ),
    )


def compare_with_population(
    daily: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count scored days per department with at least twice the date's mean event count or the user's own baseline.

    This quantifies how much a population baseline over-flags departments with normally high activity.
    """
    # Pre-aggregate days with identical comparison inputs to reduce the data to materialize and join.
    day_counts = materialize(
        with_rolling_statistics(drop_null_dates(daily), config.lookback)
        .groupBy(
            "date",
            "department",
            "daily_events",
            expr(f"earlier_rows >= {config.min_history} AS scored"),
            expr("daily_events * volume_count >= 2 * volume_sum AS personal"),
        )
        .agg(count("*").alias("days"))
    )
    population_totals = day_counts.groupBy("date").agg(
        expr("sum(days) AS all_days"), expr("sum(days * daily_events) AS all_events")
    )
    return (
        day_counts.filter("scored")
        .join(population_totals, "date")
        .withColumn(
            "population",
            expr(f"{widen_integer('daily_events')} * all_days >= 2 * all_events"),
        )
        .groupBy("department")
        .agg(
            expr("sum(days) AS scored_rows"),
            expr("sum(IF(population, days, 0)) AS population_flags"),
            expr("sum(IF(personal, days, 0)) AS personal_flags"),
            expr("sum(IF(population AND personal, days, 0)) AS both_flags"),
        )
    )
