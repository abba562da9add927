"""Measure the timing and magnitude of each user's behavioural drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    row_number,
    when,
)

from oddhours.config import CRITICAL, HIGH, MEDIUM
from oddhours.functions.exact import to_tenths, widen_integer
from oddhours.functions.labels import is_labelled
from oddhours.operators.activity import drop_null_dates
from oddhours.operators.baseline import user_history_window
from oddhours.sources.scratch import materialize


def _first_date_reaching(threshold: int) -> Column:
    return F.expr(f"min(date) FILTER (WHERE threat_score >= {threshold})")


def find_first_tier_crossings(scores: DataFrame) -> DataFrame:
    """Find the first date on which each user reached each tier, and flag users who reached CRITICAL."""
    return scores.groupBy("user_id").agg(
        _first_date_reaching(MEDIUM).alias("first_medium_date"),
        _first_date_reaching(HIGH).alias("first_high_date"),
        _first_date_reaching(CRITICAL).alias("first_critical_date"),
        _first_date_reaching(CRITICAL).isNotNull().alias("flagged"),
    )


def compute_lead_times(scores: DataFrame) -> DataFrame:
    """Compute the days between each user's first HIGH score and the start of its run of MEDIUM or higher scores."""
    run_id = count_if(col("threat_score") < MEDIUM).over(user_history_window())
    runs = (
        drop_null_dates(scores)
        .withColumn("run", run_id)
        .filter(f"threat_score >= {MEDIUM}")
        .groupBy("user_id", "run")
        .agg(
            F.min("date").alias("onset"), _first_date_reaching(HIGH).alias("first_high")
        )
    )
    return (
        runs.filter("first_high IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min("onset").alias("onset_date"),
            F.min("first_high").alias("first_high_date"),
        )
        .withColumn("lead_days", datediff("first_high_date", "onset_date"))
    )


def detect_change_points(scores: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find the change point that best fits an upward shift in each user's mean score.

    The best split maximises the between-segment sum of squares. This ratio of integers is compared
    by quotient and remainder so that exact ties resolve to the earliest split.
    """
    score = F.expr(to_tenths("threat_score"))
    preceding_window = user_history_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = user_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = drop_null_dates(scores).select(
        "user_id",
        col("date").alias("change_date"),
        count("*").over(preceding_window).alias("rows_before"),
        (count("*").over(full_window) - count("*").over(preceding_window)).alias(
            "rows_after"
        ),
        F.sum(score).over(preceding_window).alias("sum_before"),
        (F.sum(score).over(full_window) - F.sum(score).over(preceding_window)).alias(
            "sum_after"
        ),
    )
    upward_splits = splits.selectExpr(
        "*",
        f"{widen_integer('sum_after * rows_before - sum_before * rows_after')} AS rise",
        "rows_before * rows_after AS pairs",
    ).filter(f"least(rows_before, rows_after) >= {min_rows} AND rise > 0")
    remainder = F.expr("rise * rise % pairs")
    rank_window = Window.partitionBy("user_id").orderBy(
        ((F.expr("rise * rise") - remainder) / col("pairs")).desc(),
        (remainder.cast("double") / col("pairs")).desc(),
        "rows_before",
    )
    best_splits = upward_splits.withColumn(
        "place", row_number().over(rank_window)
    ).filter("place = 1")
    return best_splits.selectExpr(
        "user_id",
        "change_date",
        "rows_before",
        "rows_after",
        "sum_before / (10 * rows_before) AS mean_before",
        "sum_after / (10 * rows_after) AS mean_after",
    )


def compute_period_uplift(daily: DataFrame, recent_days: int = 30) -> DataFrame:
    """Compare each user's mean daily measures in the log's last `recent_days` days with all earlier days."""
    latest_date = daily.agg(F.max("date")).scalar()
    dated_rows = drop_null_dates(daily).withColumn(
        "recent", datediff(latest_date, "date") < recent_days
    )
    measures = {
        "events": "daily_events",
        "off_hours": "off_hours_events",
        "exfil": "downloads + exports",
    }
    agg_exprs = [
        "count_if(NOT recent) AS rows_before",
        "count_if(recent) AS rows_recent",
    ]
    for name, expr in measures.items():
        avg_before = f"avg({expr}) FILTER (WHERE NOT recent)"
        avg_recent = f"avg({expr}) FILTER (WHERE recent)"
        agg_exprs += [
            f"{avg_before} AS {name}_before",
            f"{avg_recent} AS {name}_recent",
            f"try_divide({avg_recent}, {avg_before}) AS {name}_ratio",
        ]
    return dated_rows.groupBy("user_id").agg(*map(F.expr, agg_exprs))


def count_final_multi_location_days(
    scores: DataFrame, final_days: int = 14
) -> DataFrame:
    """Count each labelled user's multi-location dates in the last `final_days` days of `scores`."""
    is_recent_for_user = (
        datediff(F.max("date").over(Window.partitionBy("user_id")), "date") < final_days
    )
    # The final period ends no earlier than a user's last date, so each user has at most `final_days` candidate dates.
    users = materialize(
        scores.withColumn(
            "candidate",
            when(is_recent_for_user & F.expr("multi_location_score > 0"), col("date")),
        )
        .groupBy("user_id")
        .agg(
            bool_or(is_labelled()).alias("labelled"),
            F.max("date").alias("last_date"),
            collect_set("candidate").alias("candidates"),
        )
    )
    dates_in_period = f"filter(candidates, day -> datediff(latest, day) < {final_days})"
    return (
        users.filter("labelled")
        .withColumn("latest", users.agg(F.max("last_date")).scalar())
        .selectExpr(
            "user_id", f"bigint(size({dates_in_period})) AS multi_location_days"
        )
    )
