"""Tests for extracts, reports, views and the evidence archive."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from oddhours.jobs import publish
from oddhours.jobs.archive import (
    ArchiveIntegrityError,
    archive_evidence,
    verify_archive,
)
from oddhours.operators.evidence import build_manifest
from oddhours.operators.verification import compute_weekly_means
from oddhours.operators.views import publish_views
from oddhours.plans.catalog import build_reference_sql
from oddhours.plans.common import load_events
from oddhours.plans.investigations import evidence_archive
from oddhours.plans.scoring import threat_scores
from oddhours.schemas import EVENTS, SCORE_EXTRACT
from oddhours.sources.inputs import read_input
from oddhours.sources.table import Table
from tests.support import (
    Stopped,
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
    run_sql,
)


def test_extract_files_are_sorted_have_headers_and_overwrite_previous_export(
    spark, awkward_dir, folder
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    scores_df = threat_scores(no_coalesce_session, awkward_dir)
    publish.export_scores(scores_df.limit(3), folder)
    publish.export_scores(scores_df, folder)
    paths = sorted(Path(folder, "score_extract").rglob("*.csv"))
    sort_keys = []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            sort_keys += [
                (
                    -float(row["threat_score"]),
                    row["user_id"],
                    not row["date"],
                    row["date"],
                )
                for row in reader
            ]
            assert reader.fieldnames == SCORE_EXTRACT.names
    assert (
        len(paths) > 1
        and sort_keys == sorted(sort_keys)
        and len(sort_keys) == scores_df.count()
    )


def test_dashboard_datasets_are_unchanged_by_csv_round_trip(spark, awkward_dir, folder):
    log_extract_df = publish.export_events(load_events(spark, awkward_dir), folder)
    score_extract_df = publish.export_scores(threat_scores(spark, awkward_dir), folder)
    assert_tables_equal(log_extract_df, load_events(spark, awkward_dir))
    publish.refresh_dashboard(
        log_extract_df.limit(9), score_extract_df.limit(9), folder
    )
    publish.refresh_dashboard(log_extract_df, score_extract_df, folder)
    for name in publish.DASHBOARD_MEASURES:
        assert_tables_equal(
            pq.read_table(f"{folder}/dashboard/{name}"),
            run_reference_sql(awkward_dir, name),
        )


def test_all_reports_are_written_even_when_checks_fail(spark, awkward_dir, folder):
    check_results_df = publish.verify(
        load_events(spark, awkward_dir), threat_scores(spark, awkward_dir), folder
    )
    assert {row.passed for row in check_results_df.collect()} == {True, False}
    for name in (
        "log_profile",
        "top_peak_users",
        "population_separation",
        "weekly_escalation",
    ):
        assert_tables_equal(
            pq.read_table(f"{folder}/reports/{name}"),
            run_reference_sql(awkward_dir, name),
        )


def test_weekly_means_are_sorted_by_week_with_nulls_last(spark, awkward_dir):
    *weeks, last = [
        row.week_number
        for row in compute_weekly_means(threat_scores(spark, awkward_dir)).collect()
    ]
    assert weeks == sorted(weeks) and last is None


def test_republishing_replaces_views(spark, sample_events):
    publish_views(sample_events)
    publish_views(make_df(spark, [make_event(at(0)), make_event(at(1))], EVENTS))
    assert spark.sql("SELECT * FROM user_daily_activity").count() == 2
    assert spark.sql("SELECT * FROM threat_scores").count() == 1


def test_archive_contains_exactly_the_critical_users(spark, awkward_dir):
    expected_sql = f"""
        SELECT user_id, count(*) AS events, min(log_id) AS min_log_id, max(log_id) AS max_log_id,
               min(timestamp) AS first_time, max(timestamp) AS last_time
        FROM access_logs
        WHERE user_id IN (SELECT user_id FROM ({build_reference_sql("user_peaks")}) WHERE peak >= 70)
        GROUP BY user_id"""
    assert_tables_equal(
        evidence_archive(spark, awkward_dir).drop("digest"),
        run_sql(awkward_dir, expected_sql),
    )


def test_digest_ignores_row_order_and_detects_changes(spark):
    first = make_event(at(6, 2, 30), role=None)
    second = make_event(at(1))

    def compute_digest(*rows: dict) -> str:
        return build_manifest(make_df(spark, rows, EVENTS)).first().digest

    changes = [
        {"role": ""},
        {"timestamp": at(6, 2, 30, 1)},
        {"timestamp": at(6, 3, 30)},
    ]
    changes.append({"department": None, "role": first["department"]})
    digests = [compute_digest(first | change, second) for change in changes]
    digests += [
        compute_digest(first),
        compute_digest(first, second, second, second),
        compute_digest(first, second),
    ]
    assert (
        len(set(digests)) == len(digests)
        and compute_digest(second, first) == digests[-1]
    )


def test_finalized_archive_is_write_once_and_tampering_is_detected(
    spark, folder, stop_before
):
    events_df = make_df(
        spark,
        [make_event(at(0)), make_event(at(1)), make_event(at(1), "bystander")],
        EVENTS,
    )
    flagged_users_df = spark.createDataFrame([("ada",)], "user_id string")
    stop_before("manifest")
    with pytest.raises(Stopped):
        archive_evidence(events_df, flagged_users_df, folder)
    manifest = archive_evidence(events_df, flagged_users_df, folder).toArrow()
    archive = Table.open(spark, f"{folder}/archive")
    assert_tables_equal(
        archive_evidence(events_df.limit(1), events_df.select("user_id"), folder),
        manifest,
    )
    assert_tables_equal(archive.read(), events_df.filter("user_id = 'ada'"))

    archive.replace(archive.read().withColumn("location", lit("elsewhere")))
    with pytest.raises(ArchiveIntegrityError):
        verify_archive(spark, folder)


def test_export_does_not_overwrite_unmanaged_directory(sample_events, tmp_path):
    (tmp_path / "log_extract").mkdir()
    with pytest.raises(FileExistsError):
        publish.export_events(sample_events, str(tmp_path))


def test_every_finding_is_published_once_with_its_incident(spark, awkward_dir, folder):
    input_dfs = [
        read_input(spark, awkward_dir, name)
        for name in ("access_logs", "resource_catalog", "site_locations")
    ]
    for _ in range(2):
        incidents_df = publish.publish_incidents(*input_dfs, folder)
    finding_counts_df = (
        spark.read.parquet(f"{folder}/incident_findings")
        .groupBy("user_id", "incident_start")
        .count()
    )
    assert sorted(finding_counts_df.collect()) == sorted(
        (*row[:2], sum(row[3:8])) for row in incidents_df.collect()
    )
