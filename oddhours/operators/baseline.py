"""Rolling per-user baselines against which each day is scored.

These windows run over daily rows, so a user's partition size is bounded by the date range, not by event volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from oddhours.config import DEFAULT_CONFIG
from oddhours.functions.exact import to_hundredths, widen_integer
from oddhours.operators.ranking import top_n_per_group

# Sort by date, with tie-breakers for a deterministic order. Null dates sort last.
HISTORY_ORDER = ("date", "employee_name", "department", "week_number")

# Baseline measures, as integer-valued SQL expressions.
MEASURES = {
    "volume": "daily_events",
    "off_hours": "off_hours_events",
    "exfil": "downloads + exports",
    "login_hour": to_hundredths("avg_login_hour"),
}
SPREAD_MEASURES = ("volume", "login_hour")
MEASURED_COLUMNS = (
    "daily_events",
    "off_hours_events",
    "avg_login_hour",
    "downloads",
    "exports",
)

_TOTALS = {
    **{f"{x}_count": f"count({x})" for x in MEASURES},
    **{f"{x}_sum": f"sum({x})" for x in MEASURES},
    **{f"{x}_squares": f"sum({widen_integer(x)} * {x})" for x in SPREAD_MEASURES},
}


def history_order() -> list[Column]:
    """Return the sort order for a user's daily rows."""
    return [asc_nulls_last(column) for column in HISTORY_ORDER]


def user_history_window() -> WindowSpec:
    """Return a window over a user's daily rows up to and including the current row."""
    return (
        Window.partitionBy("user_id")
        .orderBy(*history_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def get_latest_rows(daily: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` rows for each user."""
    newest_first = [desc_nulls_first(column) for column in HISTORY_ORDER]
    return top_n_per_group(daily, ["user_id"], newest_first, count).drop("place")


def with_measures(daily: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns, and derive `several_locations` if `unique_locations` is present."""
    exprs = MEASURES | (
        {"several_locations": "unique_locations > 1"}
        if "unique_locations" in daily.columns
        else {}
    )
    return daily.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def _running_totals(prefix: str, offset: int, calendar_days: bool) -> list[str]:
    """Return window expressions for `_TOTALS` over a user's prior history, excluding the last `offset` rows or days."""
    sort_keys = ", ".join(f"{column} NULLS LAST" for column in HISTORY_ORDER)
    order = "unix_date(date) RANGE" if calendar_days else f"{sort_keys} ROWS"
    window = f"PARTITION BY user_id ORDER BY {order} BETWEEN UNBOUNDED PRECEDING AND {offset + 1} PRECEDING"
    return [
        f"{agg_expr} OVER ({window}) AS {prefix}_{name}"
        for name, agg_expr in _TOTALS.items()
    ]


def baseline_statistics(totals: dict[str, str]) -> dict[str, str]:
    """Build SQL for the statistics that signals need from each measure's count, sum and sum of squares."""
    exprs = {
        f"{x}_{total}": totals[f"{x}_{total}"]
        for x in MEASURES
        for total in ("count", "sum")
    }
    for x in SPREAD_MEASURES:
        count, total, sum_of_squares = (
            totals[f"{x}_{name}"] for name in ("count", "sum", "squares")
        )
        exprs[f"{x}_spread"] = (
            f"{count} * {sum_of_squares} - {widen_integer(total)} * {total}"
        )
    return {name: f"double({expr})" for name, expr in exprs.items()}


def _recent_statistics() -> list[str]:
    """Build SQL for the lookback statistics by subtracting the `old` running totals from the `all` totals."""
    recent_stats = baseline_statistics(
        {name: f"(all_{name} - coalesce(old_{name}, 0))" for name in _TOTALS}
    )
    return [
        "all_volume_count AS earlier_rows",
        *(f"{expr} AS {name}" for name, expr in recent_stats.items()),
    ]


def with_rolling_statistics(
    daily: DataFrame, *lookbacks: int, calendar_days: bool = False
) -> DataFrame:
    """Add the measures, and their exact statistics over the `lookback` rows or days before each row.

    Every measure `x` gets `x_count` and `x_sum` of its non-null values. Volume and login hour also get
    `x_spread`, which is the sample variance times n(n - 1). `earlier_rows` counts all of the user's prior rows.
    Multiple lookbacks share one sort, and each produces one output row per input row.
    """
    # Spark recomputes a sliding frame for every row; subtracting two running totals is O(1) per row.
    cumulative_exprs = _running_totals("all", 0, calendar_days)
    expired_exprs = [
        [f"{n} AS lookback", *_running_totals("old", n, calendar_days)]
        for n in lookbacks
    ]
    measures = with_measures(daily)
    if len(lookbacks) == 1:
        totals = measures.selectExpr("*", *cumulative_exprs, *expired_exprs[0])
    else:
        structs = ", ".join(
            f"struct({', '.join(columns)})" for columns in expired_exprs
        )
        totals = measures.selectExpr(
            "*", *cumulative_exprs, f"array({structs}) AS old"
        ).selectExpr("*", "inline(old)")
    return totals.selectExpr(*measures.columns, "lookback", *_recent_statistics())


def baseline_columns() -> list[str]:
    """Build SQL for the output means and sample standard deviations from the `with_rolling_statistics` columns."""

    def mean(measure: str, scale: int = 1) -> str:
        return f"try_divide({measure}_sum, {scale} * {measure}_count)"

    def stddev(measure: str, scale: int = 1) -> str:
        return f"sqrt(try_divide({measure}_spread, {measure}_count * ({measure}_count - 1))) / {scale}"

    return [
        f"{mean('volume')} AS baseline_avg_events",
        f"{mean('off_hours')} AS baseline_off_hours",
        f"{mean('exfil')} AS baseline_exfil",
        f"{stddev('volume')} AS stddev_events",
        f"{mean('login_hour', 100)} AS baseline_avg_hour",
        f"{stddev('login_hour', 100)} AS stddev_hour",
    ]


def with_active_day_baseline(
    daily: DataFrame, lookback: int = DEFAULT_CONFIG.lookback
) -> DataFrame:
    """Add a baseline over the previous `lookback` rows, regardless of age. Inactive days are not zero-filled."""
    return with_rolling_statistics(daily, lookback).selectExpr(
        *daily.columns, *baseline_columns()
    )


def with_calendar_baseline(
    daily: DataFrame, days: int = DEFAULT_CONFIG.lookback
) -> DataFrame:
    """Add a baseline over the previous `days` calendar days, so that history expires while a user is inactive.

    `history_rows` counts the rows in the window. Rows with a null date have no baseline and contribute to none.
    """
    history = with_rolling_statistics(daily, days, calendar_days=True)
    return history.selectExpr(
        *daily.columns, "bigint(volume_count) AS history_rows", *baseline_columns()
    )
