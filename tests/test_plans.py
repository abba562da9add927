"""Tests for the physical plan properties that let queries scale to very large, skewed logs."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from oddhours.operators.joins import join_aggregate
from oddhours.operators.ranking import top_n_per_group
from oddhours.plans import investigations, reports, scoring, triage, upkeep
from oddhours.sources.table import store


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return an isolated SparkSession whose configuration a test can safely change."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, exposing a job's intermediate steps."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (scoring.threat_scores, 3),
        (reports.top_peak_users, 2),
        (reports.exfil_totals, 2),
        (triage.alert_episodes, 2),
        (investigations.overnight_sessions, 2),
    ],
)
def test_steps_after_rollup_share_one_shuffle_by_user(
    spark, sample_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "Python|rangepartitioning|collect_set|SortAggregate|Cartesian|NestedLoop", plan
    )


def test_all_baselines_share_one_window(spark, sample_dir):
    assert (
        get_executed_plan(scoring.threat_scores(spark, sample_dir)).count("Window [")
        == 1
    )


def test_user_filter_is_pushed_down_but_date_filter_is_not(session, sample_dir):
    filtered_df = scoring.threat_scores(session, sample_dir).filter(
        "user_id = 'ada' AND date = DATE '2026-01-05'"
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,ada)]"
        in get_executed_plan(filtered_df)
    )


def test_reports_prune_unused_columns(session, sample_dir):
    assert not re.search(
        "resource_accessed|timestamp",
        get_executed_plan(reports.top_peak_users(session, sample_dir)),
    )


def test_score_export_materializes_scores_once_before_sorting(
    session, sample_dir, written_plans
):
    reports.score_export(session, sample_dir)
    (scoring_plan,) = (plan for plan in written_plans if "access_logs" in plan)
    (sort_plan,) = (plan for plan in written_plans if "rangepartitioning" in plan)
    assert "Window" in scoring_plan and "Window" not in sort_plan


def test_location_changes_shuffle_events_once(session, sample_dir, written_plans):
    changes_df = investigations.rapid_location_change(session, sample_dir)
    count_plan, pairing_plan = (
        plan
        for plan in [*written_plans, get_executed_plan(changes_df)]
        if "access_logs" in plan
    )
    assert re.search(r"Exchange[^\n]*\n[^\n]*partial_count", count_plan)
    assert (
        pairing_plan.count("Exchange hashpartitioning") == 1
        and "rangepartitioning" not in pairing_plan
    )


def test_csv_ingest_validates_keys_once_for_all_output_tables(
    session, sample_dir, written_plans
):
    upkeep.csv_ingest(session, sample_dir)
    (ingest_plan,) = (plan for plan in written_plans if "log_csv_lines" in plan)
    assert [plan for plan in written_plans if "first_claim" in plan] == [ingest_plan]


def test_top_n_applies_partial_limit_before_shuffle(sample_events):
    plan = get_executed_plan(
        top_n_per_group(sample_events, ["user_id"], [col("log_id")], 10)
    )
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


def test_join_aggregate_splits_skewed_partition(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_skewed_date_partition_is_written_by_multiple_tasks_and_others_by_one(
    session, folder
):
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    skewed_df = session.range(90_000, numPartitions=4).selectExpr(
        "date_add(DATE '2026-03-01', int(IF(id % 3 = 0, 0, 1 + id % 20))) AS date",
        "xxhash64(id) AS load",
    )
    table = store(skewed_df, folder, dated_by="date")
    skewed_file_count, *other_file_counts = (
        len(table.read([day]).inputFiles()) for day in sorted(table.dates())
    )
    assert (
        skewed_file_count > 1
        and sorted(other_file_counts)[len(other_file_counts) // 2] == 1
    )
