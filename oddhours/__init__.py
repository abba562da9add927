"""Behavioural threat scoring for access logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

from oddhours.config import ScoringConfig
from oddhours.operators.activity import daily_activity
from oddhours.operators.scoring import score_days, score_events

__all__ = ["ScoringConfig", "daily_activity", "score_days", "score_events"]

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
