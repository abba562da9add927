"""Score against trusted days only, so that a user's own anomalies never contaminate their baseline.

Whether a day enters the history depends on its score, which depends on the history. Window functions cannot
express this recurrence, so each user's days (bounded by the date range) are folded with Spark's `aggregate`.
The fold uses the same signal expressions as the standard score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
)

from oddhours.config import DEFAULT_CONFIG, HIGH, SIGNALS, ScoringConfig
from oddhours.functions.exact import widen_integer
from oddhours.functions.signals import composite_score, build_signal_exprs
from oddhours.operators.baseline import (
    MEASURES,
    SPREAD_MEASURES,
    baseline_statistics,
    user_history_window,
    with_measures,
)
from oddhours.operators.scoring import with_composite_score
from oddhours.schemas import DAY_KEYS

_INPUT_COLUMNS = ("several_locations", "failed_logins", *MEASURES)
_RESULTS_PER_APPEND = 16

# One day's contribution to each of the baseline's running totals.
_AGGREGATE_TERMS = {
    **{f"{x}_count": f"bigint({x} IS NOT NULL)" for x in MEASURES},
    **{f"{x}_sum": f"coalesce({x}, 0)" for x in MEASURES},
    **{
        f"{x}_squares": f"coalesce({widen_integer(x)} * {x}, 0)"
        for x in SPREAD_MEASURES
    },
}


def _build_struct_sql(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _build_scoring_fold_sql(config: ScoringConfig, trusted_below: int) -> str:
    """Build SQL that folds the sorted `days` array into an array of each day's `history_rows` and signals."""
    totals = {name: f"state.totals.{name}" for name in _AGGREGATE_TERMS}
    inputs = _build_struct_sql(
        {name: f"day.{name}" for name in _INPUT_COLUMNS} | baseline_statistics(totals)
    )
    outputs = {
        "history_rows": "size(state.trusted)",
        **build_signal_exprs(config, "known."),
    }
    day_result = f"transform(array({inputs}), known -> {_build_struct_sql({name: f'bigint({x})' for name, x in outputs.items()})})"

    expired = f"get(state.trusted, {config.lookback - 1})"
    updated_history = {
        "totals": _build_struct_sql(
            {
                x: f"{total} + day.shares.{x} - coalesce({expired}.{x}, 0)"
                for x, total in totals.items()
            }
        ),
        "trusted": f"slice(array(day.shares) || state.trusted, 1, {config.lookback})",
    }
    unchanged_history = {name: f"state.{name}" for name in updated_history}
    # Appending copies the whole array, so buffer results in a small array first.
    is_buffer_full = f"size(state.latest) = {_RESULTS_PER_APPEND}"
    results = {
        "earlier": f"IF({is_buffer_full}, state.earlier || array(state.latest), state.earlier)",
        "latest": f"IF({is_buffer_full}, array(result), state.latest || array(result))",
    }
    is_trusted = f"day.place <= {config.min_history} OR {composite_score(config, 'result.')} < {trusted_below}"
    next_state = f"IF({is_trusted}, {_build_struct_sql(updated_history | results)}, {_build_struct_sql(unchanged_history | results)})"
    empty_results = (
        f"array_repeat({_build_struct_sql(dict.fromkeys(outputs, '0L'))}, 0)"
    )
    initial_state = {
        "totals": _build_struct_sql(
            {name: f"0 * days[0].shares.{name}" for name in _AGGREGATE_TERMS}
        ),
        "trusted": "slice(days.shares, 1, 0)",
        "earlier": f"array({empty_results})",
        "latest": empty_results,
    }
    # The inner fold only binds the result to a name. `transform` would also work, but copies the whole state per day.
    merge_lambda = f"(state, day) -> aggregate({day_result}, state, (same, result) -> {next_state})"
    return f"aggregate(days, {_build_struct_sql(initial_state)}, {merge_lambda}, state -> flatten(state.earlier) || state.latest)"


def score_against_trusted_days(
    daily: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, trusted_below: int = HIGH
) -> DataFrame:
    """Score each day against the user's latest trusted days.

    A day is trusted if it has too little history to be scored, or if it scores below `trusted_below`.
    """
    day_struct = struct(
        "place",
        *DAY_KEYS,
        *_INPUT_COLUMNS,
        expr(f"{_build_struct_sql(_AGGREGATE_TERMS)} AS shares"),
    )
    signals = (
        with_measures(daily)
        .withColumn("place", row_number().over(user_history_window()))
        .groupBy("user_id")
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .selectExpr(
            f"inline(arrays_zip(days, {_build_scoring_fold_sql(config, trusted_below)})) AS (day, result)"
        )
        .filter(f"day.place > {config.min_history}")
        .select(
            *(f"day.{key}" for key in DAY_KEYS),
            *(f"result.{name}" for name in ("history_rows", *SIGNALS)),
        )
    )
    return with_composite_score(signals, config).withColumn(
        "trusted", col("threat_score") < trusted_below
    )
