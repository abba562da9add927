"""Find a peer with a similar resource set for each user, without an all-pairs comparison.

Each trial assigns users to buckets by MinHash. An oversized bucket is split by one more hash at a time
(an LSH forest: Bawa, Condie and Ganesan, 2005), so popular resources or many identical profiles do not
cause skew. Matrix products over blocks of a bucket find the exact best match for each searching user.

The depth of a user's bucket determines the probability that the trial missed a peer. Unmatched users get
further trials until that probability is small for all of them, so splitting costs runtime rather than recall.
"""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    least,
    product,
    sort_array,
)

from oddhours.operators.joins import broadcast_if_small, join_aggregate
from oddhours.operators.ranking import build_rank_order, top_n_per_group
from oddhours.sources.scratch import materialize

_MAX_DEPTH = 8
_INITIAL_TRIALS = 7
_MAX_TRIALS_PER_ROUND = 28
_MATRIX_COLUMNS = 4096
_SIGNATURE_PARTS = 16
_BUNDLE_RESOURCES = 4096
_MATCH_SCHEMA = "member bigint, peer bigint, shared_resources bigint, similarity double"


def _assign_numeric_ids(uses: DataFrame, name: str, number: str) -> DataFrame:
    """Return each user or resource with its set `size`, using its lowest event id as a collision-free numeric id."""
    return uses.groupBy(name).agg(
        F.min("first_event").alias(number), count("*").alias("size")
    )


def _build_profiles(uses: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per `member` and `resource` shared with another user, with the `size` of the full profile."""
    shared = (
        _assign_numeric_ids(uses, "resource_accessed", "resource")
        .filter("size > 1")
        .drop("size")
    )
    return (
        join_aggregate(uses, shared, ["resource_accessed"])
        .join(users, "user_id")
        .select("member", "size", "resource")
    )


def _find_candidate_members(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Prune members who cannot have a peer: their resources are mostly unshared or far outnumber anyone else's."""
    members = profiles.groupBy("member", "size").agg(count("*").alias("rows"))
    second_largest_count = (
        members.orderBy(desc("rows")).limit(2).agg(F.min("rows")).scalar()
    )
    return members.filter(
        least("rows", second_largest_count) / col("size") >= min_similarity
    ).drop("size")


def _chunk_profiles(profiles: DataFrame) -> DataFrame:
    """Collect profiles into `resources` arrays, which are far cheaper to shuffle in each trial than individual rows.

    A large profile is split into several arrays.
    """
    chunk_id = expr(
        f"pmod(xxhash64(resource), ceil(size / {_BUNDLE_RESOURCES})) AS bundle"
    )
    resources = sort_array(collect_list("resource")).alias("resources")
    return profiles.groupBy("member", "size", chunk_id).agg(resources).drop("bundle")


def _compute_minhash_signatures(profile_chunks: DataFrame) -> DataFrame:
    """Compute each member's MinHash `signature`, from which all trials sample their hashes."""
    minhash_sql = ", ".join(
        f"min(xxhash64(part, {hash_index}, resource))"
        for hash_index in range(_MAX_DEPTH)
    )
    return (
        profile_chunks.selectExpr(
            "*", f"explode(sequence(1, {_SIGNATURE_PARTS})) AS part"
        )
        .selectExpr("member", "part", "explode(resources) AS resource")
        .groupBy("member", "part")
        .agg(expr(f"array({minhash_sql}) AS minima"))
        .groupBy("member")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(part, minima))).minima) AS signature"
            )
        )
    )


def _assign_lsh_buckets(
    members: DataFrame, trials: range, bucket_users: int, block_rows: int
) -> DataFrame:
    """Assign each member its shallowest unsplit `bucket` and a `block` in each trial.

    Buckets with no searching member are dropped.
    """
    hash_indices = [
        random.Random(trial).sample(range(_SIGNATURE_PARTS * _MAX_DEPTH), _MAX_DEPTH)
        for trial in trials
    ]
    candidates = (
        members.selectExpr(
            "*",
            f"posexplode(from_json('{hash_indices}', 'array<array<int>>')) AS (trial, places)",
        )
        .selectExpr(
            "member",
            "rows",
            "searching",
            "trial",
            "transform(places, place -> signature[place]) AS hashes",
        )
        .selectExpr("*", f"explode(sequence(1, {_MAX_DEPTH})) AS depth")
        .withColumn("parent", expr("xxhash64(trial, slice(hashes, 1, depth - 1))"))
        .selectExpr(
            "* EXCEPT (hashes)", "xxhash64(trial, slice(hashes, 1, depth)) AS bucket"
        )
    )
    # The few oversized buckets fully determine a member's depth, so its other candidate buckets need no shuffle.
    bucket_counts = candidates.filter(f"depth < {_MAX_DEPTH}").groupBy("bucket").count()
    oversized = broadcast_if_small(
        materialize(bucket_counts.filter(f"count > {bucket_users}").select("bucket"))
    )
    assignments = (
        candidates.join(oversized, "bucket", "left_anti")
        .join(
            oversized.selectExpr("bucket AS parent", "true AS was_split"),
            "parent",
            "left",
        )
        .filter("depth = 1 OR was_split")
        .drop("parent", "was_split")
    )
    num_blocks = expr(
        f"least(ceil(greatest(count(*) / {bucket_users}, sum(rows) / {block_rows})), count(*)) AS blocks"
    )
    bucket_stats = assignments.groupBy("depth", "bucket").agg(
        count("*").alias("members"), num_blocks, bool_or("searching").alias("needed")
    )
    active_assignments = join_aggregate(
        assignments, bucket_stats.filter("needed"), ["depth", "bucket"]
    )
    return active_assignments.withColumn(
        "block", expr("pmod(xxhash64(bucket, member), blocks)")
    )


def _count_overlaps(
    row_index: np.ndarray, column_index: np.ndarray, query_rows: np.ndarray
) -> np.ndarray:
    """Count the columns each query row shares with every other row of a binary matrix in coordinate (COO) format."""
    num_rows = row_index.max() + 1
    num_columns = column_index.max() + 1
    overlaps = np.zeros((len(query_rows), num_rows), np.int64)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_batch = (column_index >= start) & (column_index < start + _MATRIX_COLUMNS)
        matrix = np.zeros((num_rows, min(_MATRIX_COLUMNS, num_columns)), np.float32)
        matrix[row_index[in_batch], column_index[in_batch] - start] = 1
        overlaps += (matrix[query_rows] @ matrix.T).astype(np.int64)
    overlaps[np.arange(len(query_rows)), query_rows] = 0
    return overlaps


def _best_matches(rows: pa.Table) -> pa.Table:
    """Return each searching member's best match by Jaccard similarity among the profiles of one or two blocks."""
    members, first_rows, member_index = np.unique(
        rows["member"], return_index=True, return_inverse=True
    )
    sizes = rows["size"].to_numpy()[first_rows]
    query_rows = np.flatnonzero(rows["searching"].to_numpy()[first_rows])
    row_index = np.repeat(
        member_index, pc.list_value_length(rows["resources"]).to_numpy()
    )
    overlaps = _count_overlaps(
        row_index,
        np.unique(pc.list_flatten(rows["resources"]), return_inverse=True)[1],
        query_rows,
    )
    similarity = overlaps / (sizes[query_rows, None] + sizes - overlaps)
    best_index = np.arange(len(query_rows)), similarity.argmax(axis=1)
    return pa.table(
        {
            "member": members[query_rows],
            "peer": members[best_index[1]],
            "shared_resources": overlaps[best_index],
            "similarity": similarity[best_index],
        }
    )


def _find_best_matches(
    profile_chunks: DataFrame,
    buckets: DataFrame,
    min_similarity: float,
    cross_block: bool,
) -> DataFrame:
    """Return each searching member's best peer as `found`, from its own blocks or, if `cross_block`, whole buckets."""
    comparisons = buckets.filter("members > 1").withColumn("other", col("block"))
    if cross_block:
        queries = comparisons.filter("searching")
        query_blocks = queries.selectExpr("bucket", "block AS other").distinct()
        candidates = (
            comparisons.filter("NOT searching")
            .drop("other")
            .join(query_blocks, "bucket")
        )
        comparisons = queries.withColumn(
            "other", expr("explode(sequence(0, blocks - 1))")
        ).unionByName(candidates)
    peers = (
        comparisons.selectExpr(
            "member",
            "searching",
            "bucket",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .join(profile_chunks, "member")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_best_matches, _MATCH_SCHEMA)
        .filter(col("similarity") >= min_similarity)
    )
    best_peers = top_n_per_group(
        peers, ["member"], build_rank_order("similarity", "peer"), 1
    )
    return best_peers.selectExpr(
        "member", "struct(peer, shared_resources, similarity) AS found"
    )


def _search_peers(
    profiles: DataFrame,
    min_similarity: float,
    miss_rate: float,
    bucket_users: int,
    block_rows: int,
) -> DataFrame:
    """Run rounds of LSH trials until every member has a peer or a miss probability of at most `miss_rate`.

    Members of a large group of identical profiles find a peer in any block, so the first round compares only
    within blocks. Only members still searching after that are compared against every block of a bucket.
    """
    profile_chunks = materialize(_chunk_profiles(profiles))
    members = _find_candidate_members(profiles, min_similarity).join(
        _compute_minhash_signatures(profile_chunks), "member"
    )
    members = materialize(members).selectExpr(
        "*", "NULL AS best", "1D AS miss", "true AS searching"
    )
    trials = range(_INITIAL_TRIALS)
    while True:
        buckets = materialize(
            _assign_lsh_buckets(members, trials, bucket_users, block_rows)
        )
        cross_block = trials.start > 0
        collision_prob = F.pow(min_similarity, "depth") / (
            1 if cross_block else col("blocks")
        )
        miss_probs = (
            buckets.filter("searching")
            .groupBy("member")
            .agg(product(1 - collision_prob).alias("missed"))
        )
        members = materialize(
            members.join(miss_probs, "member", "left")
            .join(
                _find_best_matches(
                    profile_chunks, buckets, min_similarity, cross_block
                ),
                "member",
                "left",
            )
            .selectExpr(
                "member",
                "rows",
                "signature",
                "coalesce(best, found) AS best",
                "miss * nvl(missed, 1) AS miss",
            )
            .withColumn("searching", isnull("best") & (col("miss") > miss_rate))
        )
        if members.filter("searching").isEmpty():
            return members.filter("best IS NOT NULL").select("member", "best.*")
        trials = range(
            trials.stop, trials.stop + min(trials.stop, _MAX_TRIALS_PER_ROUND)
        )


def find_similar_peers(
    events: DataFrame,
    min_similarity: float = 0.5,
    miss_rate: float = 0.03,
    bucket_users: int = 1024,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Find one peer per user whose resource set has a Jaccard similarity of at least `min_similarity` to the user's.

    Reported overlaps are exact. About `miss_rate` of the users who have a peer may be missed. A task
    holds two blocks of full profiles, each limited to about `bucket_users` users and `block_rows` resources.
    """
    access_keys = ["user_id", "resource_accessed"]
    uses = materialize(
        events.dropna(subset=access_keys)
        .groupBy(access_keys)
        .agg(F.min("log_id").alias("first_event"))
    )
    users = materialize(_assign_numeric_ids(uses, "user_id", "member"))
    return (
        _search_peers(
            materialize(_build_profiles(uses, users)),
            min_similarity,
            miss_rate,
            bucket_users,
            block_rows,
        )
        .join(users, "member")
        .join(users.selectExpr("member AS peer", "user_id AS peer_user_id"), "peer")
        .select("user_id", "peer_user_id", "shared_resources", "similarity")
    )
