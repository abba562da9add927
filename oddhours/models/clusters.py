"""User clustering by activity profile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from oddhours.functions.labels import is_action, is_exfil
from oddhours.models.fitting import feature_vector, with_clusters
from oddhours.sources.scratch import materialize


def build_activity_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's event count and shares of off-hours, weekend, exfiltration and failed login events."""
    conditions = {
        "off_hours_share": col("is_off_hours") == 1,
        "weekend_share": col("is_weekend") == 1,
        "exfil_share": is_exfil(),
        "failed_login_share": is_action("FAILED_LOGIN"),
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    )
    return events.groupBy("user_id").agg(count("*").alias("events"), *shares)


def cluster_users(events: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Add a k-means `cluster` to the output of `build_activity_profiles`.

    Clustering separates out night workers and service accounts. The event count is log-transformed, and all
    five features are standardised so that none dominates.
    """
    profiles = materialize(build_activity_profiles(events))
    feature_exprs = ["ln(events)", *profiles.columns[2:]]
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({x}) AS mean, IF(min({x}) < max({x}), stddev_pop({x}), NULL) AS spread)"
            for x in feature_exprs
        )
    ).first()
    standardised = [
        f"({x} - {stats.mean}D) / {stats.spread}D" if stats.spread else "0"
        for x, stats in zip(feature_exprs, feature_stats)
    ]
    features_df = profiles.withColumn("features", feature_vector(standardised))
    return with_clusters(features_df, num_clusters).drop("features")
