"""Check that the large-log code paths shuffle little data and return the same rows as the small-log paths."""

import gzip
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from oddhours.operators import joins, peers
from oddhours.operators.activity import daily_activity
from oddhours.plans import upkeep
from oddhours.plans.common import load_events
from oddhours.schemas import EVENTS
from oddhours.sources import table
from tests.support import (
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a SparkSession with size thresholds lowered so that every table is treated as large."""
    monkeypatch.setattr(joins, "_CHEAP_SHUFFLE_BYTES", 0, raising=False)
    monkeypatch.setattr(table, "_LEAST_ROWS_PER_FILE", 1, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def count_shuffles_after(plan: str, scan_pattern: str) -> list[int]:
    """Return the number of shuffles downstream of each file scan that matches the pattern."""
    counts, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            *(node for node in ancestors if node[0] < depth),
            (depth, line[depth:]),
        ]
        if re.search(f"FileScan.*{scan_pattern}", line):
            counts.append(sum(node.startswith("Exchange") for _, node in ancestors))
    return counts


@pytest.mark.parametrize("address_bits, most_strays", [(20, 5), (1, 10_000)])
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    session, monkeypatch, address_bits, most_strays
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", address_bits)
    df = session.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    split_dfs = joins.split_by_candidate_keys(
        df, df.filter("id % 100 = 0").selectExpr("int(key) AS key")
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert (
        set(range(0, 10_000, 100)) <= set(candidate_ids)
        and len(candidate_ids) <= 100 + most_strays
    )


def test_csv_import_does_not_shuffle_non_conflicting_records(
    session, awkward_dir, plans
):
    assert_tables_equal(
        upkeep.csv_export_import(session, awkward_dir),
        load_events(session, awkward_dir),
    )
    (validation_plan,) = (plan for plan in plans if "first_claim" in plan)
    assert 0 in count_shuffles_after(validation_plan, "employee_name")


def test_log_write_and_correction_merge_do_not_shuffle_unchanged_events(
    session, awkward_dir, plans
):
    assert_tables_equal(
        upkeep.log_correction_merge(session, awkward_dir),
        run_reference_sql(awkward_dir, "log_correction_merge"),
    )
    assert count_shuffles_after(plans[0], "access_logs") == [0]
    assert 0 in count_shuffles_after(plans[-1], "/events/")
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_rows_spanning_many_dates_are_repartitioned_by_date(session, folder):
    df = session.range(520, numPartitions=4).selectExpr(
        "id", "date_add(DATE '2026-03-01', int(id % 130)) AS date"
    )
    target_table = table.Table(session, folder, df.schema.toNullable(), "date")
    target_table.replace(df, from_files=True)
    assert len(target_table.read().inputFiles()) == 130


@pytest.mark.parametrize("settings", [{}, {"share_events": 3}])
def test_rollup_does_not_expand_events_before_shuffle(session, awkward_dir, settings):
    daily_df = daily_activity(load_events(session, awkward_dir), **settings)
    assert "Expand" not in get_executed_plan(daily_df)
    assert_tables_equal(daily_df, run_reference_sql(awkward_dir, "user_daily_activity"))


def test_feed_daily_upsert_avoids_redundant_shuffles(session, awkward_dir, plans):
    assert_tables_equal(
        upkeep.feed_daily_upsert(session, awkward_dir),
        run_reference_sql(awkward_dir, "feed_daily_upsert"),
    )
    assert {
        count for plan in plans for count in count_shuffles_after(plan, "siem_feed")
    } == {1}
    assert not any("LeftSemi" in plan for plan in plans)


def test_purge_aggregates_log_once_and_does_not_shuffle_retained_events(
    session, awkward_dir, plans
):
    assert_tables_equal(
        upkeep.log_retention(session, awkward_dir),
        run_reference_sql(awkward_dir, "log_retention"),
    )
    _, copy_plan = (plan for plan in plans if count_shuffles_after(plan, "/full-log-"))
    assert set(count_shuffles_after(copy_plan, "/full-log-")) == {0}


def test_profiles_are_shuffled_as_arrays_and_chunked_profiles_are_compared_in_full(
    session, plans, monkeypatch
):
    monkeypatch.setattr(peers, "_BUNDLE_RESOURCES", 4, raising=False)
    profiles = {"ada": range(18), "bo": range(2, 20)}
    events = [
        make_event(at(), user, resource_accessed=str(n))
        for user, resource_ids in profiles.items()
        for n in resource_ids
    ]
    matches = peers.find_similar_peers(make_df(session, events, EVENTS)).collect()
    assert sorted(matches) == [("ada", "bo", 16, 0.8), ("bo", "ada", 16, 0.8)]
    assert re.search(r"_best_matches\([^)]* resources#", "".join(plans))
