"""Distinct counts, percentiles and frequent items computed from bounded-size summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from oddhours.functions.labels import is_exfil
from oddhours.operators.activity import drop_null_dates

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch with this many counters has a maximum error of 3.5 / 8192, or 0.04%, of the row count.
_MAX_TRACKED_RESOURCES = 6000
_SKETCH_MERGE_GROUPS = 256


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and HyperLogLog sketches of users and resources per department and date."""
    # Hash strings first because the sketch ignores empty strings.
    resource_hash = when(isnotnull("resource_accessed"), xxhash64("resource_accessed"))
    return (
        drop_null_dates(events)
        .groupBy("department", "date")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users"),
            hll_sketch_agg(resource_hash, _HLL_LG_CONFIG_K).alias("resources"),
        )
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and resources per department and week, per week and overall."""
    sketches = daily_sketches.withColumn("week_start", trunc("date", "week"))

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            expr("coalesce(sum(events), 0) AS events"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
            expr("hll_sketch_estimate(hll_union_agg(resources)) AS approx_resources"),
        )
        return merged.select(lit(level).alias("level"), "*")

    return (
        aggregate_level("department_week", "department", "week_start")
        .unionByName(aggregate_level("week", "week_start"), allowMissingColumns=True)
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
    )


def compute_score_percentiles(scores: DataFrame) -> DataFrame:
    """Compute each department's median, 90th percentile, 99th percentile and maximum score.

    Scores have about a thousand distinct values, so the frequency map that Spark merges is small and exact.
    """
    percentiles = (
        expr(
            f"percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY threat_score) AS p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return scores.groupBy("department").agg(
        count("*").alias("scored_rows"),
        *percentiles,
        F.max("threat_score").alias("max_score"),
    )


def find_frequent_exfil_resources(
    events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find resources that account for at least `min_share` of all downloads and exports, with estimated counts.

    Only sketches are shuffled, regardless of resource cardinality. False positives just below `min_share` are
    possible, but there are no false negatives.
    """
    error_bound = 3 / _MAX_TRACKED_RESOURCES
    if min_share <= 2 * error_bound:
        raise ValueError(
            f"shares of {2 * error_bound} or less are lost in the sketch's error"
        )
    threshold = min_share - error_bound
    sketches = (
        events.filter(is_exfil() & isnotnull("resource_accessed"))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            count("*").alias("actions"),
            expr(
                f"approx_top_k_accumulate(resource_accessed, {_MAX_TRACKED_RESOURCES}) AS sketch"
            ),
        )
    )
    # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("actions").alias("total_actions"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_RESOURCES}) AS sketch"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))",
            "total_actions",
        )
        .filter(col("count") >= threshold * col("total_actions"))
        .toDF("resource_accessed", "approx_actions", "total_actions")
    )
