"""Access analysis that joins events to the resource catalog, role grants and watchlist cases.

The lookup tables have no broadcast hints, so Spark broadcasts them only when they are small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    trunc,
)

from oddhours.functions.labels import is_exfil, is_labelled, label_group_name
from oddhours.sources.scratch import materialize


def filter_sensitive_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the events whose resource is marked sensitive in at least one catalog row."""
    return events.join(catalog.filter("is_sensitive"), "resource_accessed", "left_semi")


def resource_categories(catalog: DataFrame) -> DataFrame:
    """Return the distinct, non-null (resource, category) pairs."""
    return catalog.select("resource_accessed", "category").dropna().distinct()


def granted_categories(grants: DataFrame) -> DataFrame:
    """Return the distinct, non-null (role, category) pairs."""
    return grants.select("role", "category").dropna().distinct()


def sensitive_breadth(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarise how many sensitive categories labelled and normal users access, including users with none."""
    user_stats = (
        events.join(
            resource_categories(catalog.filter("is_sensitive")),
            "resource_accessed",
            "left",
        )
        .groupBy("user_id")
        .agg(
            bool_or(is_labelled()).alias("labelled"),
            count_distinct("category").alias("breadth"),
        )
    )
    return user_stats.groupBy(label_group_name(col("labelled"))).agg(
        count("*").alias("user_count"),
        avg("breadth").alias("avg_categories"),
        F.max("breadth").alias("max_categories"),
    )


def grant_usage(events: DataFrame, catalog: DataFrame, grants: DataFrame) -> DataFrame:
    """Classify each granted or accessed category as `used`, `unused` or `ungranted` per quarter, user and role."""
    group_keys = ["quarter_start", "user_id", "role"]
    role_events = events.dropna(subset=["date", "role"]).withColumn(
        "quarter_start", trunc("date", "quarter")
    )
    accesses = role_events.join(
        resource_categories(catalog), "resource_accessed"
    ).select(*group_keys, "category", "date")
    user_grants = (
        role_events.select(group_keys)
        .distinct()
        .join(granted_categories(grants), "role")
    )
    # Grant rows have a null `date` after the union.
    status = "CASE WHEN count(date) = 0 THEN 'unused' WHEN count(date) = count(*) THEN 'ungranted' ELSE 'used' END"
    return (
        accesses.unionByName(user_grants, allowMissingColumns=True)
        .groupBy(*group_keys, "category")
        .agg(
            count("date").alias("events"),
            F.max("date").alias("last_used"),
            expr(status).alias("status"),
        )
    )


def categories_to_restrict(
    events: DataFrame, flagged_users: DataFrame, catalog: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the sensitive categories that each flagged user has accessed or is granted through any role.

    Access without a grant indicates an access path that revoking the user's roles would not remove.
    """
    sensitive_resources = resource_categories(catalog.filter("is_sensitive"))
    usage = materialize(
        events.join(materialize(flagged_users), "user_id", "left_semi")
        .groupBy("user_id", "role", "resource_accessed")
        .agg(
            count("*").alias("events"),
            count_if(is_exfil()).alias("exfil"),
            F.max("date").alias("last_used"),
        )
    )
    sensitive_grants = granted_categories(grants).join(
        sensitive_resources, "category", "left_semi"
    )
    user_grants = (
        usage.select("user_id", "role").distinct().join(sensitive_grants, "role")
    )
    # Grant rows have null `events` after the union.
    return (
        usage.join(sensitive_resources, "resource_accessed")
        .unionByName(user_grants, allowMissingColumns=True)
        .groupBy("user_id", "category")
        .agg(
            expr("bool_or(events IS NULL) AS granted"),
            expr("coalesce(sum(events), 0) AS events"),
            expr("coalesce(sum(exfil), 0) AS exfil_actions"),
            F.max("last_used").alias("last_used"),
        )
    )


def watched_access(
    events: DataFrame, cases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return events on sensitive resources during a user's open watchlist cases, with the lowest matching `case_id`.

    Case intervals are first clipped to each day on which the user was active. Cases that span a whole day are then
    deduplicated into one row, which avoids a join explosion for accounts with many events and many cases.
    """
    event_cols = ["log_id", "user_id", "timestamp", "resource_accessed", "action_type"]
    day_start = expr("CAST(date(timestamp) AS TIMESTAMP_NTZ) AS midnight")
    sensitive_events = filter_sensitive_events(events, catalog).select(
        *event_cols, day_start
    )
    case_intervals = (
        sensitive_events.select("user_id", "midnight")
        .distinct()
        .join(cases, "user_id")
        .groupBy(
            "user_id",
            "midnight",
            expr("greatest(opened_at, midnight) AS since"),
            expr("least(closed_at, midnight + INTERVAL '24' HOUR) AS until"),
        )
        .agg(F.min("case_id").alias("case_id"))
        .filter("since < until")
    )
    return (
        sensitive_events.join(case_intervals, ["user_id", "midnight"])
        .filter("timestamp >= since AND timestamp < until")
        .groupBy(event_cols)
        .agg(F.min("case_id").alias("case_id"))
    )
