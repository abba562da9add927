"""Circular statistics for working hours, so that 23:00 and 01:00 average to midnight rather than noon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, cos, expr, row_number, sin

from oddhours.config import DEFAULT_CONFIG, SIGNAL_CAP, ScoringConfig
from oddhours.functions.exact import round_half_up, widen_integer
from oddhours.operators.baseline import user_history_window
from oddhours.schemas import DAY_KEYS

# Hours are fixed-point integers in units of 1/10,000 of an hour.
_UNITS_PER_HOUR = 10_000
_UNITS_PER_DAY = 24 * _UNITS_PER_HOUR

# The circular mean is treated as undefined below this mean resultant length.
_MIN_RESULTANT_LENGTH = 1e-6


def _circular_mean_hour(sine: str, cosine: str, step: int) -> str:
    """Build SQL for the circular mean hour from the mean sine and cosine, rounded to the nearest `step` units."""
    steps = round_half_up(
        f"atan2({sine}, {cosine}) / (2 * pi()) * {_UNITS_PER_DAY // step}"
    )
    return f"IF(hypot({sine}, {cosine}) >= {_MIN_RESULTANT_LENGTH}, pmod(bigint({steps}) * {step}, {_UNITS_PER_DAY}), NULL)"


def _circular_distance(hour: str) -> str:
    return f"least(abs({hour} - baseline), {_UNITS_PER_DAY} - abs({hour} - baseline))"


def circular_shifts(
    events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute and score the circular distance between each scored day's mean hour and the user's baseline hour.

    As with the non-circular signal, a zero-variance history scores 0 and a day without a mean hour scores the cap.
    """
    angle = "pmod(hour_of_day, 24) * pi() / 12"
    daily = events.groupBy(*DAY_KEYS).agg(
        expr(f"avg(sin({angle})) AS sine"), expr(f"avg(cos({angle})) AS cosine")
    )
    lookback_window = user_history_window().rowsBetween(-config.lookback, -1)
    mean_angle = expr(f"hour * 2 * pi() / {_UNITS_PER_DAY}")
    sum_of_squares = f"aggregate(past, 0L, (total, earlier) -> total + bigint(pow({_circular_distance('earlier')}, 2)))"
    scaled_z_squared = (
        f"{widen_integer('shift')} * shift * {200**2} * (size(past) - 1) div squares"
    )
    signal = (
        f"(floor(sqrt(least({scaled_z_squared}, {(2 * SIGNAL_CAP) ** 2}))) + 1) div 2"
    )
    return (
        daily.selectExpr(
            *DAY_KEYS,
            f"{_circular_mean_hour('sine', 'cosine', _UNITS_PER_HOUR // 100)} AS hour",
        )
        .select(
            "*",
            row_number().over(user_history_window()).alias("place"),
            collect_list("hour").over(lookback_window).alias("past"),
            avg(sin(mean_angle)).over(lookback_window).alias("sine"),
            avg(cos(mean_angle)).over(lookback_window).alias("cosine"),
        )
        .filter(col("place") > config.min_history)
        .selectExpr("*", f"{_circular_mean_hour('sine', 'cosine', 1)} AS baseline")
        .selectExpr(
            "*",
            f"{_circular_distance('hour')} AS shift",
            f"IF(size(past) > 1, {sum_of_squares}, NULL) AS squares",
        )
        .selectExpr(
            *DAY_KEYS,
            f"hour / {_UNITS_PER_HOUR} AS circular_hour",
            f"baseline / {_UNITS_PER_HOUR} AS baseline_hour",
            f"shift / {_UNITS_PER_HOUR} AS shift_hours",
            f"sqrt(try_divide(squares, size(past) - 1)) / {_UNITS_PER_HOUR} AS spread_hours",
            f"IF(squares > 0, {signal}, 0) / 100 AS circular_shift_score",
        )
    )
