"""SQL expression builders for the six signals, the composite score and the tier.

Signals are computed in hundredths from the columns that `operators.baseline.with_rolling_statistics` adds
for each measure `x`: the current value `x`, and `x_count`, `x_sum` and `x_spread` over the user's history.

Each expression references its inputs as few times as possible, because Spark inlines it into every filter
on the score and the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

from oddhours.config import (
    CRITICAL,
    FAILED_LOGIN_STEPS,
    HIGH,
    MAX_SCORE,
    MEDIUM,
    SIGNAL_CAP,
    SIGNAL_MAXIMA,
    TIERS,
    UNITS_PER_POINT,
    RatioRule,
    ScoringConfig,
)
from oddhours.functions.exact import round_half_up


def deviation_signal(measure: str, rises_only: bool) -> str:
    """Return the capped absolute z-score of a measure. With `rises_only`, values below the mean score 0.

    The signal is 0 if the history has no variance. Otherwise a null value scores `SIGNAL_CAP`.
    """
    deviation = f"coalesce({measure}_count * {measure} - {measure}_sum, double('inf'))"
    if rises_only:
        deviation = f"greatest({deviation}, 0)"
    z_squared = f"try_divide({100**2} * ({measure}_count - 1) * pow({deviation}, 2), {measure}_count * {measure}_spread)"
    return f"least({round_half_up(f'sqrt(coalesce({z_squared}, 0))')}, {SIGNAL_CAP})"


def ratio_signal(measure: str, rule: RatioRule) -> str:
    """Score a count as a ratio to its mean, or per event if the mean is at or below the cutoff.

    A null count scores `SIGNAL_CAP`.
    """
    exceeds_cutoff = f"100 * {measure}_sum > {rule.cutoff} * {measure}_count"
    ratio = round_half_up(
        f"try_divide(100 * {measure}_count * {measure}, {measure}_sum)"
    )
    return f"least(IF({exceeds_cutoff}, {ratio}, {rule.per_event}D * {measure}), {SIGNAL_CAP})"


def failed_login_signal(failure_count: str) -> str:
    """Return the signal value for the highest failed-login threshold reached."""
    when_clauses = " ".join(
        f"WHEN {failure_count} >= {n} THEN {value}"
        for n, value in reversed(FAILED_LOGIN_STEPS)
    )
    return f"CASE {when_clauses} ELSE 0 END"


def build_signal_exprs(config: ScoringConfig, prefix: str = "") -> dict[str, str]:
    """Return all six signal expressions by name. Pass a `prefix` such as `day.` if the inputs are struct fields."""
    return {
        "access_spike_score": deviation_signal(f"{prefix}volume", rises_only=True),
        "off_hours_score": ratio_signal(f"{prefix}off_hours", config.off_hours),
        "exfil_score": ratio_signal(f"{prefix}exfil", config.exfil),
        "time_shift_score": deviation_signal(f"{prefix}login_hour", rises_only=False),
        "multi_location_score": f"IF({prefix}several_locations, {SIGNAL_MAXIMA['multi_location_score']}, 0)",
        "failed_login_score": failed_login_signal(f"{prefix}failed_logins"),
    }


def composite_score(config: ScoringConfig, prefix: str = "") -> str:
    """Return the capped weighted sum of the signal columns (in hundredths), rounded to one decimal place."""
    weighted_sum = " + ".join(
        f"{weight} * {prefix}{signal}" for signal, weight in config.signal_units.items()
    )
    return f"least({round_half_up(f'({weighted_sum}) / {UNITS_PER_POINT // 10}')}, {10 * MAX_SCORE}) / 10"


def score_to_tier(score: str) -> str:
    """Map a score to its tier name."""
    upper_bounds = zip(TIERS, (MEDIUM, HIGH, CRITICAL))
    when_clauses = " ".join(
        f"WHEN {score} < {upper_bound} THEN '{tier}'"
        for tier, upper_bound in upper_bounds
    )
    return f"CASE {when_clauses} ELSE '{TIERS[-1]}' END"
