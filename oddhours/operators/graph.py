"""Graph algorithms that find related users through shared resources."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from oddhours.functions.labels import is_exfil
from oddhours.operators.joins import join_aggregate
from oddhours.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, which shrinks the graph by a constant factor per iteration even if it is one long chain.
    The neighbours of high-degree nodes are partially aggregated before the shuffle.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").filter("a != b"))
    while not mappings or not edges.isEmpty():
        endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
        priority_a, priority_b = (
            f"struct(xxhash64({len(mappings)}, {node_col}) AS lot, {node_col} AS node)"
            for node_col in "ab"
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                expr(f"min(least({priority_a}, {priority_b})).node AS target")
            )
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    # Compose the mappings in reverse order so that the largest table is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("target", "final"), "target", "left"
        ).selectExpr("node", "coalesce(final, target) AS target")
    return labels.toDF("node", "component")


def find_linked_user_groups(
    events: DataFrame, flagged_users: DataFrame, max_resource_users: int = 10
) -> DataFrame:
    """Find groups of users connected by off-hours downloads or exports of the same rarely used resources.

    Each resource's users are linked to one anchor user, which gives the same components as linking all
    pairs. `critical_users` counts the members listed in `flagged_users`.
    """
    accesses = materialize(
        events.filter("resource_accessed IS NOT NULL")
        .groupBy("resource_accessed", "user_id")
        .agg(bool_or(is_exfil() & expr("is_off_hours = 1")).alias("took"))
    )
    rare_resources = (
        accesses.groupBy("resource_accessed")
        .agg(
            count("*").alias("users"),
            expr("min(user_id) FILTER (WHERE took) AS anchor"),
        )
        .filter(f"users <= {max_resource_users}")
    )
    exfil_accesses = join_aggregate(
        accesses.filter("took"), rare_resources, ["resource_accessed"]
    )
    members = materialize(
        connected_components(exfil_accesses.selectExpr("anchor AS a", "user_id AS b"))
        .withColumnRenamed("node", "user_id")
        .join(flagged_users.withColumn("is_flagged", lit(True)), "user_id", "left")
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        count("is_flagged").alias("critical_users"),
    )
    return join_aggregate(members, groups, ["component"]).drop(
        "component", "is_flagged"
    )


def _compute_edge_risk(
    edges: DataFrame, risks: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Compute the `risk` that each edge propagates from its `src_col` node to its `dst_col` node."""
    return join_aggregate(edges, risks, [src_col]).selectExpr(
        dst_col, f"risk * share_of_{src_col} AS risk"
    )


def _aggregate_resource_risk(edges: DataFrame, user_risk: DataFrame) -> DataFrame:
    return (
        _compute_edge_risk(edges, user_risk, "user_id", "resource")
        .groupBy("resource")
        .agg(F.sum("risk").alias("risk"))
    )


def _compute_user_risk(
    edges: DataFrame, sources: DataFrame, restart_prob: float, tolerance: float
) -> DataFrame:
    """Compute user risk by power iteration. Each step propagates risk from users to resources and back."""
    damping = 1 - restart_prob
    source_count = max(sources.count(), 1)
    restart_risk = sources.select(
        "user_id", lit(restart_prob / source_count).alias("risk")
    )
    # The graph is bipartite, so the users' total probability mass is known in advance. The initial error
    # over all nodes is then at most 2 * damping^2, and every step multiplies it by damping^2.
    risk = sources.select(
        "user_id", lit(1 / (1 + damping) / source_count).alias("risk")
    )
    steps = max(math.ceil(math.log(tolerance / 2, damping**2)) - 1, 1)
    for step in range(1, steps + 1):
        contributions = _compute_edge_risk(
            edges, _aggregate_resource_risk(edges, risk), "resource", "user_id"
        )
        risk = (
            contributions.union(restart_risk)
            .groupBy("user_id")
            .agg(F.sum("risk").alias("risk"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            risk = materialize(risk)
    return risk


def propagate_risk(
    events: DataFrame,
    flagged_users: DataFrame,
    restart_prob: float = 0.3,
    tolerance: float = 0.001,
) -> DataFrame:
    """Run personalised PageRank from `flagged_users` over the user-resource graph of downloads and exports.

    The random walk restarts at a flagged user with probability `restart_prob`. The total absolute (L1) error
    across all nodes is at most `tolerance`.
    """
    edges = materialize(
        events.filter(is_exfil())
        .selectExpr("user_id", "resource_accessed AS resource")
        .dropna()
        .distinct()
    )
    users = edges.groupBy("user_id").agg(count("*").alias("degree"))
    resources = edges.groupBy("resource").agg(count("*").alias("degree"))
    sources = materialize(users.join(flagged_users, "user_id", "left_semi"))
    for node_col, nodes in (("user_id", users), ("resource", resources)):
        edges = join_aggregate(
            edges,
            nodes.selectExpr(
                node_col, f"{1 - restart_prob}D / degree AS share_of_{node_col}"
            ),
            [node_col],
        )
    edges = materialize(edges)
    user_risk = _compute_user_risk(edges, sources, restart_prob, tolerance)

    def build_node_rows(
        node_type: str, node_col: str, nodes: DataFrame, risks: DataFrame
    ) -> DataFrame:
        return nodes.join(risks, node_col, "left").selectExpr(
            f"'{node_type}' AS node_type",
            f"{node_col} AS node",
            "degree",
            "coalesce(risk, 0) AS risk",
        )

    user_rows = build_node_rows("user", "user_id", users, user_risk)
    return user_rows.union(
        build_node_rows(
            "resource",
            "resource",
            resources,
            _aggregate_resource_risk(edges, user_risk),
        )
    )
