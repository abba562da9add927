"""Build each user's role history and detect continued use of the previous role's access."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lag, max_by, min_by

from oddhours.operators.access import granted_categories, resource_categories
from oddhours.operators.joins import join_aggregate
from oddhours.operators.timeline import (
    EVENT_ORDER,
    CHUNK_KEYS,
    ROWS_PER_CHUNK,
    with_chunk_keys,
)
from oddhours.sources.scratch import materialize

_PERIOD_KEYS = ["user_id", "period"]


def _count_accesses_by_period(events: DataFrame, rows_per_piece: int) -> DataFrame:
    """Count events per resource and `period`, which numbers a user's runs of consecutive events in one role.

    Runs are numbered within each chunk of a user's events, then offset by the runs in preceding chunks.
    """
    chunk_window = Window.partitionBy(CHUNK_KEYS).orderBy(*EVENT_ORDER)
    valid_events = events.dropna(subset=["timestamp", "role"]).select(
        "user_id", *EVENT_ORDER, "role", "resource_accessed"
    )
    access_counts = materialize(
        with_chunk_keys(valid_events, rows_per_piece)
        .withColumn("is_move", lag("role").over(chunk_window) != col("role"))
        .withColumn("moves", count_if("is_move").over(chunk_window))
        .groupBy(*CHUNK_KEYS, "moves", "role", "resource_accessed")
        .agg(
            count("*").alias("events"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(CHUNK_KEYS[1:])
    offsets = (
        access_counts.groupBy(CHUNK_KEYS)
        .agg(
            F.max("moves").alias("inside"),
            min_by("role", "moves").alias("opens"),
            max_by("role", "moves").alias("ends"),
        )
        .withColumn(
            "on_entry",
            (~lag("ends").over(user_window).eqNullSafe(col("opens"))).cast("long"),
        )
        .select(
            *CHUNK_KEYS,
            (
                F.sum(col("on_entry") + col("inside")).over(user_window) - col("inside")
            ).alias("shift")
        )
    )
    return materialize(
        access_counts.join(offsets, CHUNK_KEYS).withColumn(
            "period", col("shift") + col("moves")
        )
    )


def build_role_periods(
    events: DataFrame,
    catalog: DataFrame,
    grants: DataFrame,
    rows_per_piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return one row per run of a user's consecutive events in one role, skipping null timestamps and roles.

    `leftover_events` counts accesses to categories granted to the previous role but not the current one.
    """
    access_counts = _count_accesses_by_period(events, rows_per_piece)
    periods = materialize(
        access_counts.groupBy(*_PERIOD_KEYS, "role").agg(
            F.min("first").alias("valid_from"), F.sum("events").alias("events")
        )
    )
    previous_roles = periods.selectExpr(
        "user_id", "period + 1 AS period", "role AS previous_role"
    )
    period_ends = periods.selectExpr(
        "user_id", "period - 1 AS period", "valid_from AS valid_to"
    )

    # The collected sets are bounded by the number of categories in the catalog.
    category_sets = (
        resource_categories(catalog)
        .groupBy("resource_accessed")
        .agg(collect_set("category").alias("reached"))
    )
    role_grants = (
        granted_categories(grants)
        .groupBy("role")
        .agg(collect_set("category").alias("granted"))
    )
    after_change = join_aggregate(
        access_counts.join(previous_roles, _PERIOD_KEYS),
        category_sets,
        ["resource_accessed"],
    )
    after_change = join_aggregate(
        after_change,
        role_grants.toDF("previous_role", "was_granted"),
        ["previous_role"],
    )
    residual_access = (
        join_aggregate(after_change, role_grants, ["role"], "left")
        .filter(
            "arrays_overlap(reached, array_except(was_granted, coalesce(granted, array())))"
        )
        .groupBy(_PERIOD_KEYS)
        .agg(
            F.sum("events").alias("leftover_events"),
            F.max("last").alias("last_leftover_at"),
        )
    )
    return (
        periods.join(previous_roles, _PERIOD_KEYS, "left")
        .join(period_ends, _PERIOD_KEYS, "left")
        .join(residual_access, _PERIOD_KEYS, "left")
        .fillna(0, ["leftover_events"])
        .select(
            *_PERIOD_KEYS,
            "role",
            "previous_role",
            "valid_from",
            "valid_to",
            "events",
            "leftover_events",
            "last_leftover_at"
        )
    )
