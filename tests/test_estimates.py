"""Tests comparing sketch- and sample-based estimates with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from oddhours.operators.estimates import (
    build_daily_reach_sketches,
    find_frequent_exfil_resources,
    estimate_weekly_reach,
)
from oddhours.plans import reports
from tests.support import collect_records, run_sql


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_weekly_reach_is_close_to_exact_counts(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    sql = """
        SELECT ['department_week', 'week', 'total'][1 + grouping(department) + grouping(week)], department, week,
               count(*), count(DISTINCT user_id), count(DISTINCT resource_accessed)
        FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM access_logs WHERE date IS NOT NULL)
        GROUP BY ROLLUP (week, department)"""
    exact_counts = {
        row[:3]: row[3:]
        for row in (tuple(r.values()) for r in collect_records(run_sql(data_dir, sql)))
    }
    estimates = reports.approx_weekly_reach(spark, data_dir).collect()
    assert Counter(row[:4] for row in estimates) == Counter(
        (*key, counts[0]) for key, counts in exact_counts.items()
    )
    assert all(
        row[4:] == pytest.approx(exact_counts[row[:3]][1:], rel=0.05, abs=2)
        for row in estimates
    )


def test_sketch_size_is_bounded_at_high_user_cardinality(spark):
    events = spark.range(400_000).selectExpr(
        "'Sales' AS department",
        "date_add(DATE '2026-03-02', int(id % 3)) AS date",
        "string(id % 200000) AS user_id",
        "string(NULL) AS resource_accessed",
    )
    sketches = build_daily_reach_sketches(events)
    assert sketches.agg(F.max(length("users"))).first()[0] < 20_000
    total = estimate_weekly_reach(sketches).filter("level = 'total'").first()
    assert (total.approx_users, total.approx_resources) == (
        pytest.approx(200_000, rel=0.05),
        0,
    )


def check_frequent_resources(result_rows: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row.resource_accessed: row.approx_actions for row in result_rows}
    assert {row.total_actions for row in result_rows} == {total} and len(
        estimates
    ) == len(result_rows)
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.004 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
        )


def test_finds_heavy_hitters_in_edge_case_log(spark, awkward_dir):
    sql = "SELECT resource_accessed AS name FROM access_logs WHERE action_type IN ('DOWNLOAD', 'EXPORT')"
    exact_counts = Counter(run_sql(awkward_dir, sql).drop_null()["name"].to_pylist())
    check_frequent_resources(
        reports.approx_top_exfil_resources(spark, awkward_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    resource_expr = "CASE WHEN id < 1500 THEN 'just in' WHEN id < 2699 THEN 'just out' WHEN id % 3 = 0 THEN 'hot' END"
    events = spark.range(300_000, numPartitions=5).selectExpr(
        "'EXPORT' AS action_type",
        f"coalesce({resource_expr}, string(id)) AS resource_accessed",
    )
    exact_counts = Counter(events.toArrow()["resource_accessed"].to_pylist())
    check_frequent_resources(
        find_frequent_exfil_resources(events).collect(), exact_counts
    )
