"""Test that incrementally updated tables match a full recomputation after interruptions and reruns."""

import pytest
from pyspark.sql.functions import col

from oddhours import ScoringConfig, daily_activity, score_events
from oddhours.jobs import event_log
from oddhours.jobs.daily_scoring import DailyHistoryStore, score_date
from oddhours.plans.common import load_events
from oddhours.schemas import EVENTS, FEED
from oddhours.sources.inputs import read_input
from oddhours.sources.table import Table
from tests.support import (
    Stopped,
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
)


def test_merge_feed_recovers_from_interruptions_and_is_idempotent(
    spark, awkward_dir, folder, stop_before
):
    events = load_events(spark, awkward_dir)
    feed = read_input(spark, awkward_dir, "siem_feed")
    log_table = event_log.create_event_log(events, folder)
    daily_table = event_log.daily_table(spark, folder)
    daily_table.replace(daily_activity(events))
    unaffected_files = daily_table.read([at(15).date()]).inputFiles()
    for table_name in ("daily", "events"):
        stop_before(table_name)
        with pytest.raises(Stopped):
            event_log.merge_feed(feed, folder)
    assert_tables_equal(
        event_log.merge_feed(feed, folder),
        run_reference_sql(awkward_dir, "feed_daily_upsert"),
    )
    dirs_before_rerun = log_table.folders(), daily_table.folders()
    assert event_log.merge_feed(feed, folder).isEmpty()
    assert (log_table.folders(), daily_table.folders()) == dirs_before_rerun
    assert daily_table.read([at(15).date()]).inputFiles() == unaffected_files
    assert_tables_equal(
        log_table.read(), run_reference_sql(awkward_dir, "log_with_feed")
    )
    assert_tables_equal(daily_table.read(), daily_activity(log_table.read()))
    quarantined_df = Table.open(spark, f"{folder}/quarantine/feed").read()
    assert_tables_equal(
        quarantined_df.select("log_id"),
        feed.filter("user_id IS NULL").select("log_id").distinct(),
    )


def test_daily_scoring_matches_full_recomputation_across_snapshots_and_reruns(
    spark, folder, stop_before
):
    config = ScoringConfig(lookback=2)
    rows = [
        make_event(at(day, 3 * n), action_type="EXPORT")
        for day in (0, 1, 2, 3, 5, 6)
        for n in range(1 + day % 4)
    ]
    rows += [make_event(at(day, 9), "returner") for day in (-90, -80, 6)] + [
        make_event(at(day), "joiner") for day in (3, 6)
    ]
    events = make_df(spark, rows, EVENTS)
    history = DailyHistoryStore(spark, folder, config)
    history.start(daily_activity(events.filter(col("date") < at(2).date())))
    for day in (2, 3, 4, 5, 6):
        score_date(events, at(day).date(), folder, config)
    assert history.snapshot.exists()

    events = events.union(
        make_df(spark, [make_event(at(3, 22), action_type="DOWNLOAD")], EVENTS)
    )
    stop_before("scores")
    with pytest.raises(Stopped):
        score_date(events, at(3).date(), folder, config)
    for day in (3, 5, 6, 6):
        scores_table = score_date(events, at(day).date(), folder, config)
    assert_tables_equal(
        scores_table.read(),
        score_events(events, config).filter(col("date") >= at(2).date()),
    )

    with pytest.raises(ValueError, match="start date"):
        score_date(events, at(1).date(), folder, config)
    with pytest.raises(ValueError, match="shorter lookback"):
        DailyHistoryStore(spark, folder)
