"""Predicates on the ground-truth label and action type. Null values never match."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from oddhours.config import EXFIL_ACTIONS

INSIDER_GROUP = "Insider Threat"
NORMAL_GROUP = "Normal User"


def is_labelled() -> Column:
    """Return true for rows labelled as an insider threat."""
    return col("is_insider_threat").eqNullSafe(1)


def label_group_name(is_insider: Column) -> Column:
    """Map the insider threat flag to the `user_group` name shown in reports."""
    return when(is_insider, INSIDER_GROUP).otherwise(NORMAL_GROUP).alias("user_group")


def is_action(action: str) -> Column:
    """Return true for events whose `action_type` exactly matches `action`."""
    return col("action_type") == action


def is_exfil() -> Column:
    """Return true for downloads and exports."""
    return col("action_type").isin(*EXFIL_ACTIONS)
