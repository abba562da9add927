"""Reference implementation of the scoring rules, evaluated day by day in exact rational arithmetic."""

import math
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import groupby
from statistics import mean, variance

from oddhours.config import SIGNALS
from oddhours.schemas import DAY_KEYS


def _round_half_up(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


def _z_score(
    value: Fraction | None, baseline: list[Fraction], rises_only: bool
) -> Fraction:
    if len(set(baseline)) < 2 or (rises_only and value <= mean(baseline)):
        return Fraction(0)
    if value is None:
        return Fraction(5)
    z_squared = (value - mean(baseline)) ** 2 / variance(baseline)
    with localcontext(prec=80):
        abs_z = (Decimal(z_squared.numerator) / z_squared.denominator).sqrt()
        return Fraction(min(abs_z, Decimal(5)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _ratio(
    value: Fraction | None, baseline: list[Fraction], cutoff: str, fallback_rate: str
) -> Fraction:
    if value is None:
        return Fraction(5)
    mean_exceeds_cutoff = baseline and mean(baseline) > Fraction(cutoff)
    return _round_half_up(
        min(
            (
                value / mean(baseline)
                if mean_exceeds_cutoff
                else Fraction(fallback_rate) * value
            ),
            Fraction(5),
        ),
        2,
    )


def _measures(day: dict) -> list[Fraction | None]:
    values = (
        day["daily_events"],
        day["off_hours_events"],
        day["downloads"] + day["exports"],
        day["avg_login_hour"],
    )
    return [None if value is None else Fraction(str(value)) for value in values]


def score_day(day: dict, history: list[dict]) -> dict:
    """Compute the signals and threat score for a daily row, using `history` as the baseline."""
    metrics = _measures(day)
    baselines = [
        [value for value in column if value is not None]
        for column in zip(*map(_measures, history))
    ]
    signals = [
        _z_score(metrics[0], baselines[0], rises_only=True),
        _ratio(metrics[1], baselines[1], "0.2", "0.8"),
        _ratio(metrics[2], baselines[2], "0.3", "0.6"),
        _z_score(metrics[3], baselines[3], rises_only=False),
        Fraction(3, 2) * (day["unique_locations"] > 1),
        Fraction(["0", "0.8", "0.8", "1.5", "1.5", "2"][min(day["failed_logins"], 5)]),
    ]
    raw_score = sum(
        weight * signal
        for weight, signal in zip(
            (4, 5, 6, 3, Fraction(10, 3), Fraction(5, 2)), signals
        )
    )
    return dict(
        zip(SIGNALS, map(float, signals)),
        threat_score=float(_round_half_up(min(raw_score, 100), 1)),
    )


def score_all(
    daily_rows: list[dict], trusted_below: float = math.inf
) -> dict[tuple, dict]:
    """Apply `score_day` to every row except each user's first, and key the results by `DAY_KEYS`."""
    sort_keys = ("user_id", "date", "employee_name", "department", "week_number")
    sorted_rows = sorted(
        daily_rows, key=lambda row: [(row[key] is None, row[key]) for key in sort_keys]
    )
    scores = {}
    for _, days in groupby(sorted_rows, lambda row: row["user_id"]):
        history = [next(days)]
        for day in days:
            day_scores = scores[tuple(day[key] for key in DAY_KEYS)] = score_day(
                day, history[-14:]
            )
            if day_scores["threat_score"] < trusted_below:
                history.append(day)
    return scores


def scores_by_key(rows: list[dict]) -> dict[tuple, dict]:
    """Convert scored rows to the format returned by `score_all`."""
    return {
        tuple(row[key] for key in DAY_KEYS): {
            c: row[c] for c in (*SIGNALS, "threat_score")
        }
        for row in rows
    }
