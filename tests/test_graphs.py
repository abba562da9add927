"""Tests comparing connected components, risk propagation and peer similarity with brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest

from oddhours.operators.graph import connected_components, propagate_risk
from oddhours.operators.peers import find_similar_peers
from oddhours.plans.common import load_events
from oddhours.plans.investigations import risk_propagation
from oddhours.schemas import EVENTS
from tests.support import (
    at,
    make_event,
    run_reference_sql,
    make_df,
    collect_records,
    run_sql,
)


def test_long_chain_and_star_form_two_components(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [
        ("hub", f"hub{n}") for n in range(200)
    ]
    components = defaultdict(list)
    for row in connected_components(
        spark.createDataFrame([*edges, ("alone", "alone")], ["a", "b"])
    ).collect():
        components[row.component].append(row.node[:3])
    assert sorted(components.values()) == [["cha"] * 401, ["hub"] * 201]


def check_risks(result_rows: list, edges: list[tuple], sources: set[str]) -> None:
    nodes = sorted(
        {
            node
            for user, resource in edges
            for node in (("user", user), ("resource", resource))
        }
    )
    node_index, adjacency = {node: n for n, node in enumerate(nodes)}, np.zeros(
        (len(nodes), len(nodes))
    )
    for user, resource in edges:
        adjacency[node_index["user", user], node_index["resource", resource]] = 1
    adjacency += adjacency.T
    restart_weights = np.array(
        [kind == "user" and name in sources for kind, name in nodes], float
    )
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.7 * adjacency / adjacency.sum(axis=0),
        0.3 * restart_weights / max(restart_weights.sum(), 1),
    )
    result_rows = sorted(result_rows)
    assert [row[:3] for row in result_rows] == [
        (*node, degree) for node, degree in zip(nodes, adjacency.sum(axis=0))
    ]
    risks = np.array([row.risk for row in result_rows])
    assert (
        np.abs(risks - expected).sum() <= 0.001
        and (risks >= 0).all()
        and (risks[expected == 0] == 0).all()
    )


def test_risk_matches_linear_system_solution(spark, awkward_dir):
    sql = "SELECT DISTINCT user_id, resource_accessed FROM access_logs WHERE action_type IN ('DOWNLOAD', 'EXPORT')"
    edges = [
        tuple(row.values())
        for row in collect_records(run_sql(awkward_dir, sql).drop_null())
    ]
    sources = {
        row["user_id"]
        for row in collect_records(run_reference_sql(awkward_dir, "user_peaks"))
        if row["peak"] >= 70
    }
    check_risks(risk_propagation(spark, awkward_dir).collect(), edges, sources)


@pytest.mark.parametrize("sources", [{"0", "no edges"}, set()])
def test_risk_on_slow_mixing_path_with_colliding_user_and_resource_names(
    spark, sources
):
    edges = [(str(n), str(n + step)) for n in range(30) for step in (0, 1)] + [
        ("island", "island")
    ]
    events = [
        make_event(at(), user, resource_accessed=resource, action_type="EXPORT")
        for user, resource in edges
    ]
    flagged_users = spark.createDataFrame(
        [(user,) for user in sources], "user_id string"
    )
    check_risks(
        propagate_risk(make_df(spark, events, EVENTS), flagged_users).collect(),
        edges,
        sources,
    )


def check_peers(events, **options) -> None:
    resources_by_user = defaultdict(set)
    for user, resource in (
        events.select("user_id", "resource_accessed").dropna().distinct().collect()
    ):
        resources_by_user[user].add(resource)

    def compute_overlap(a: str, b: str) -> tuple[int, float]:
        shared_count = len(resources_by_user[a] & resources_by_user[b])
        return shared_count, shared_count / len(
            resources_by_user[a] | resources_by_user[b]
        )

    peers = find_similar_peers(events, **options).collect()
    assert len({row.user_id for row in peers}) == len(peers)
    assert all(
        row[0] != row[1]
        and row[2:] == compute_overlap(*row[:2])
        and row.similarity >= 0.5
        for row in peers
    )
    n_users_with_peer = sum(
        any(a != b and compute_overlap(a, b)[1] >= 0.5 for b in resources_by_user)
        for a in resources_by_user
    )
    assert len(peers) >= int(0.9 * n_users_with_peer) > 0


def test_peer_similarity_is_exact_with_high_recall(sample_events):
    check_peers(sample_events)


def test_peer_similarity_is_exact_when_buckets_are_split_into_blocks(
    spark, awkward_dir
):
    check_peers(load_events(spark, awkward_dir), block_rows=20)


def test_finds_borderline_peers_in_oversized_buckets(spark):
    rng, resources_by_user = random.Random(3), {
        f"copy{n}": ["a", "b"] for n in range(30)
    }
    for pair in range(100):
        pair_resources = rng.sample(range(60), 12)
        resources_by_user |= {
            f"left{pair}": ["all", "every", *pair_resources[:8]],
            f"right{pair}": ["all", "every", *pair_resources[3:]],
        }
    events = [
        make_event(at(), user, resource_accessed=str(name))
        for user, names in resources_by_user.items()
        for name in names
    ]
    check_peers(make_df(spark, events, EVENTS), bucket_users=12)
