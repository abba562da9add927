"""Scoring model parameters.

Signals are represented in hundredths, so scoring uses integer arithmetic and a score exactly on a
tier boundary is always assigned to the same tier.
"""

import math
from dataclasses import dataclass

# Tier names, and the minimum score for each tier above LOW.
TIERS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
MEDIUM, HIGH, CRITICAL = 20, 40, 70
MAX_SCORE = 100

SIGNAL_CAP = 500

# Pairs of (minimum failed logins per day, signal value).
FAILED_LOGIN_STEPS = ((1, 80), (3, 150), (5, 200))

# Maximum value of each of the six signals.
SIGNAL_MAXIMA = {
    "access_spike_score": SIGNAL_CAP,
    "off_hours_score": SIGNAL_CAP,
    "exfil_score": SIGNAL_CAP,
    "time_shift_score": SIGNAL_CAP,
    "multi_location_score": 150,
    "failed_login_score": 200,
}
SIGNALS = tuple(SIGNAL_MAXIMA)

# Fixed-point scale of the composite score. Using the LCM makes every signal's contribution an integer.
UNITS_PER_POINT = math.lcm(*SIGNAL_MAXIMA.values())

# Actions that count as data exfiltration.
EXFIL_ACTIONS = ("DOWNLOAD", "EXPORT")

# First and last hour of the working day (inclusive).
WORKING_HOURS = (7, 19)


@dataclass(frozen=True)
class RatioRule:
    """Divide a count by its baseline if the baseline exceeds `cutoff`; otherwise multiply it by `per_event`."""

    cutoff: int
    per_event: int


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for daily scoring.

    lookback: the number of preceding active days in the baseline window.
    min_history: the number of preceding active days a user needs before being scored.
    weights: the points that each signal adds at its maximum, in the order of `SIGNALS`.
    """

    lookback: int = 14
    min_history: int = 1
    weights: tuple[int, ...] = (20, 25, 30, 15, 5, 5)
    off_hours: RatioRule = RatioRule(cutoff=20, per_event=80)
    exfil: RatioRule = RatioRule(cutoff=30, per_event=60)

    def __post_init__(self) -> None:
        if self.lookback < 1 or self.min_history < 1:
            raise ValueError("lookback and min_history must be at least 1")
        if len(self.weights) != len(SIGNALS) or not all(
            isinstance(w, int) for w in self.weights
        ):
            raise ValueError(
                f"weights must be one whole number for each of {', '.join(SIGNALS)}"
            )
        if min(self.off_hours.cutoff, self.exfil.cutoff) < 0:
            raise ValueError("a baseline cut-off cannot be negative")

    @property
    def signal_units(self) -> dict[str, int]:
        """Composite score units contributed per hundredth of each signal."""
        return {
            signal: weight * (UNITS_PER_POINT // SIGNAL_MAXIMA[signal])
            for signal, weight in zip(SIGNALS, self.weights)
        }


DEFAULT_CONFIG = ScoringConfig()
