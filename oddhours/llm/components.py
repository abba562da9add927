"""Merge linked document groups into connected components. Each group is identified by its minimum ID."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from oddhours.operators.graph import connected_components
from oddhours.operators.joins import broadcast_if_small, join_aggregate
from oddhours.sources.scratch import Save


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"group": list(parents), "merged": list(map(find_root, list(parents)))}
        )


def find_connected_components(
    edges: DataFrame, save: Save, max_task_edges: int = 100_000
) -> DataFrame:
    """Map each `group` in the edge list (`a`, `b`) to `merged`, the minimum ID in its connected component.

    The input is the few edges that remain between groups already formed within tasks. Up to `max_task_edges`
    are resolved by union-find in one task; larger graphs use distributed contraction, with the same result.
    """
    edges = save(edges.filter("a != b"))
    if edges.count() <= max_task_edges:
        return save(
            edges.coalesce(1).mapInArrow(_union_find, "group long, merged long")
        )
    labels = save(connected_components(edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("merged"))
    return save(
        join_aggregate(labels, min_ids, ["component"]).selectExpr(
            "node AS group", "merged"
        )
    )


def apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's `group` with its merged group ID, if it has one."""
    joined = df.join(broadcast_if_small(merges), "group", "left")
    return joined.withColumn("group", coalesce("merged", "group")).select(df.columns)
