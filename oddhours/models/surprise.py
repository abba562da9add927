"""Surprisal scoring for a user's first access to a resource."""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from oddhours.models.fitting import with_clusters
from oddhours.operators.joins import join_aggregate
from oddhours.sources.scratch import materialize

_HASH_DIMENSIONS = 128


def assign_peer_groups(user_resources: DataFrame, num_groups: int) -> DataFrame:
    """Assign each user a `peer_group` by running k-means on L2-normalised resource vectors.

    Signed feature hashing keeps the vectors at a small, fixed size regardless of the number of resources.
    """
    sparse_features = (
        user_resources.groupBy(
            "user_id",
            expr(f"int(pmod(xxhash64(resource_accessed), {_HASH_DIMENSIONS})) AS axis"),
        )
        .agg(expr("sum(sign(hash(resource_accessed))) AS value"))
        .groupBy("user_id")
        .agg(expr("map_from_entries(collect_list(struct(axis, value))) AS coordinates"))
    )
    dense_array = expr(
        f"transform(sequence(0, {_HASH_DIMENSIONS - 1}), axis -> coalesce(coordinates[axis], 0))"
    )
    profiles = materialize(
        sparse_features.select("user_id", dense_array.alias("profile"))
    )
    features_df = Normalizer(inputCol="profile", outputCol="features").transform(
        profiles.withColumn("profile", array_to_vector("profile"))
    )
    return with_clusters(features_df, num_groups).selectExpr(
        "user_id", "cluster AS peer_group"
    )


def rank_first_accesses(
    events: DataFrame, feed: DataFrame, groups: int = 24, prior_weight: int = 5
) -> DataFrame:
    """Rank the user-resource pairs that appear in `feed` but not in `events` by surprisal.

    The probability of an access is the share of the user's peer group that has accessed the resource, smoothed
    toward the share of all users with a pseudo-count of `prior_weight` peers. `surprise_bits` is its negative
    base-2 logarithm. `place` is the rank per user, starting at 1 for the highest surprisal; ties share a rank.
    Users absent from `events` have no peer group and are scored against all users.
    """
    access_keys = ["user_id", "resource_accessed"]
    user_resources = materialize(events.select(access_keys).dropna().distinct())
    memberships = materialize(assign_peer_groups(user_resources, groups))
    first_accesses = (
        feed.dropna(subset=access_keys)
        .groupBy(access_keys)
        .agg(
            F.min("timestamp").alias("first_seen"),
            count_distinct("log_id").alias("events"),
        )
        .join(user_resources, access_keys, "left_anti")
    )

    enriched_accesses = first_accesses.join(memberships, "user_id", "left")
    for count_col, df, join_keys in (
        ("group_users", memberships, ["peer_group"]),
        (
            "peers_with_access",
            user_resources.join(memberships, "user_id"),
            ["peer_group", "resource_accessed"],
        ),
        ("resource_users", user_resources, ["resource_accessed"]),
    ):
        counts = df.groupBy(join_keys).agg(count("*").alias(count_col))
        enriched_accesses = join_aggregate(
            enriched_accesses, counts, join_keys, "left"
        ).fillna(0, [count_col])

    global_share = f"(resource_users + 0.5D) / {memberships.count() + 1}"
    probability = f"(peers_with_access + {prior_weight} * {global_share}) / (peer_users + {prior_weight})"
    scored_accesses = materialize(
        enriched_accesses.selectExpr(
            *first_accesses.columns,
            "greatest(group_users - 1, 0) AS peer_users",
            "peers_with_access",
            "resource_users",
            f"round(-log2({probability}), 3) AS surprise_bits",
        )
    )
    # Rank over distinct surprisal values, which keeps window partitions small even for very active users.
    rank_keys = ["user_id", "surprise_bits"]
    running_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(desc("surprise_bits"))
    )
    ranks = (
        scored_accesses.groupBy(rank_keys)
        .count()
        .select(*rank_keys, (running_count - col("count") + 1).alias("place"))
    )
    return scored_accesses.join(ranks, rank_keys).select(
        *scored_accesses.columns, "place"
    )
