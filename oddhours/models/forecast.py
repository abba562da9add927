"""Forecasting which users will soon escalate to CRITICAL, and backtesting those forecasts."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit

from oddhours.config import CRITICAL, MEDIUM
from oddhours.models.classifier import DAILY_FEATURES
from oddhours.models.fitting import fit_classifier
from oddhours.operators.activity import drop_null_dates
from oddhours.session import run_concurrently
from oddhours.sources.scratch import materialize

# A forecast compares the last week with the preceding three weeks.
_RECENT_DAYS, _OBSERVED_DAYS = 7, 28

# Minimum number of known escalations in the training data required to produce a forecast.
MIN_CASES = 20


def _drift_features(horizon_days: int) -> dict[str, str]:
    """Return SQL feature aggregates over the days up to a cutoff. `age` is 0 on the cutoff and negative after it."""
    recent_filter = f"FILTER (WHERE age >= 0 AND age < {_RECENT_DAYS})"
    baseline_filter = f"FILTER (WHERE age >= {_RECENT_DAYS})"
    features = {
        "recent_peak": f"max(threat_score) FILTER (WHERE age >= 0 AND age < {horizon_days})",
        "last_week_peak": f"max(threat_score) {recent_filter}",
        "recent_mean_score": f"avg(threat_score) {recent_filter}",
        "recent_elevated_share": f"avg(int(threat_score >= {MEDIUM})) {recent_filter}",
        "recent_days": f"count(*) {recent_filter}",
        "earlier_peak_score": f"max(threat_score) {baseline_filter}",
    }
    for name in DAILY_FEATURES:
        features[f"earlier_{name}"] = f"avg({name}) {baseline_filter}"
        features[f"{name}_rise"] = (
            f"avg({name}) {recent_filter} - avg({name}) {baseline_filter}"
        )
    return features


def _build_weekly_examples(scores: DataFrame, horizon_days: int) -> DataFrame:
    """Build one example per recently scored user and weekly cutoff, `weeks_ago` weeks before the latest date."""
    first_critical = f"min(IF(threat_score >= {CRITICAL}, date, NULL)) OVER (PARTITION BY user_id) AS first_critical"
    feature_exprs = (f"{expr} AS {name}" for name, expr in DAILY_FEATURES.items())
    daily_features = materialize(
        drop_null_dates(scores).selectExpr(
            "user_id", "date", "threat_score", first_critical, *feature_exprs
        )
    )
    # Each day falls in the feature window of a few later cutoffs and the label window of a few earlier ones.
    min_weeks_ago = f"greatest(0, ceil((days_ago - {_OBSERVED_DAYS - 1}) / 7))"
    max_weeks_ago = f"floor((days_ago + {horizon_days}) / 7)"
    return (
        daily_features.withColumn(
            "days_ago", datediff(daily_features.agg(F.max("date")).scalar(), "date")
        )
        .selectExpr(
            "*", f"explode(sequence({min_weeks_ago}, {max_weeks_ago})) AS weeks_ago"
        )
        .withColumn("age", F.expr("int(days_ago - 7 * weeks_ago)"))
        .withColumn("cutoff", date_add("date", col("age")))
        .groupBy("cutoff", "user_id", "weeks_ago")
        .agg(
            F.expr("bool_or((first_critical <= cutoff) IS TRUE) AS already_critical"),
            F.expr(f"int(bool_or(age < 0 AND threat_score >= {CRITICAL})) AS label"),
            *(
                F.expr(expr).alias(name)
                for name, expr in _drift_features(horizon_days).items()
            ),
        )
        .filter("recent_peak IS NOT NULL")
    )


def weekly_forecasts(
    scores: DataFrame,
    weeks_ago: Collection[int] | None = None,
    horizon_weeks: int = 2,
    l2_penalty: float = 0.01,
) -> DataFrame:
    """Predict each recently scored user's `probability` of a first CRITICAL day within the horizon after a `cutoff`.

    Cutoffs are `weeks_ago` weeks before the latest date, and default to all those whose outcome, `escalated`, is
    known. Each cutoff has its own model, trained only on outcomes known at that point. Escalations are rare, so
    a monotonic constraint ensures that drift never lowers the risk. The probability is null for users who are
    `already_critical`, and for all users while `earlier_cases` is below `MIN_CASES`.
    """
    examples = materialize(_build_weekly_examples(scores, 7 * horizon_weeks))
    cases_by_week = dict(
        examples.groupBy("weeks_ago")
        .agg(F.expr("count_if(label = 1 AND NOT already_critical)"))
        .collect()
    )
    features = list(_drift_features(7 * horizon_weeks))

    def forecast_week(week: int) -> DataFrame:
        earlier_cases = sum(
            count
            for case_week, count in cases_by_week.items()
            if case_week >= week + horizon_weeks
        )
        week_df = examples.filter(col("weeks_ago") == week)
        if earlier_cases >= MIN_CASES:
            train_df = examples.filter(
                f"weeks_ago >= {week + horizon_weeks} AND NOT already_critical"
            )
            week_df = fit_classifier(train_df, features, l2_penalty, rising=True)(
                week_df
            )
        else:
            week_df = week_df.withColumn("probability", lit(None).cast("double"))
        return week_df.selectExpr(
            "cutoff",
            "user_id",
            "recent_peak",
            "already_critical",
            f"IF(weeks_ago >= {horizon_weeks}, label = 1, NULL) AS escalated",
            f"{earlier_cases}L AS earlier_cases",
            "IF(already_critical, NULL, probability) AS probability",
        )

    weeks = weeks_ago or {
        horizon_weeks,
        *(week for week in cases_by_week if week > horizon_weeks),
    }
    forecasts = run_concurrently(
        scores.sparkSession, *(partial(forecast_week, week) for week in weeks)
    )
    return reduce(lambda acc, df: acc.union(df), forecasts)


def forecast_escalation(scores: DataFrame) -> DataFrame:
    """Return the forecast as of the latest date, with a `status` that explains any null probability."""
    status = f"IF(already_critical, 'already_critical', IF(earlier_cases < {MIN_CASES}, 'too_few_cases', 'forecast'))"
    return weekly_forecasts(scores, [0]).selectExpr(
        "* EXCEPT (escalated)", f"{status} AS status"
    )


def _compute_roc_auc(df: DataFrame, score_col: str) -> DataFrame:
    """Compute ROC AUC per cutoff: the share of positive-negative pairs ranked correctly, with ties counting half.

    Scores are first rounded to six decimal places and aggregated, which bounds the window partition size.
    """
    class_counts = df.groupBy("cutoff", F.round(score_col, 6).alias("value")).agg(
        F.expr("count_if(escalated) AS cases"),
        F.expr("count_if(NOT escalated) AS others"),
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("cutoff").orderBy("value"))
        - col("others") / 2
    )
    auc = F.expr(
        f"try_divide(sum(cases * beaten), double(sum(cases)) * sum(others)) AS {score_col}_roc_area"
    )
    return (
        class_counts.dropna()
        .withColumn("beaten", negatives_below)
        .groupBy("cutoff")
        .agg(auc)
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Summarise expected and observed cases per cutoff, with ROC AUC for the forecast and a recent-peak baseline."""
    summary = backtest.groupBy("cutoff", "earlier_cases").agg(
        F.expr(f"earlier_cases < {MIN_CASES} AS too_few_cases"),
        F.sum("probability").alias("expected_cases"),
        F.expr("count_if(escalated AND NOT already_critical) AS observed_cases"),
    )
    for score_col in ("probability", "recent_peak"):
        summary = summary.join(
            _compute_roc_auc(backtest.filter("NOT already_critical"), score_col),
            "cutoff",
            "left",
        )
    return summary
