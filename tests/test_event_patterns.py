"""Boundary tests for the event-level operators, with hand-computed expected results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lag

from oddhours.operators import movement, sessions, staging
from oddhours.operators.circular_hours import circular_shifts
from oddhours.operators.role_periods import build_role_periods
from oddhours.operators.timeline import CHUNK_KEYS, with_chunk_keys
from oddhours.plans.catalog import get_named_queries
from oddhours.plans.common import load_events
from oddhours.schemas import EVENTS, RESOURCE_CATALOG, SITE_LOCATIONS
from oddhours.sources.inputs import read_input
from tests.support import (
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
    write_inputs,
)


@pytest.mark.parametrize("rows_per_piece", [1, 2, 50])
def test_chunking_preserves_all_consecutive_event_pairs(
    spark, awkward_dir, rows_per_piece
):
    events = (
        load_events(spark, awkward_dir)
        .select("log_id", "user_id", "timestamp")
        .dropna()
    )
    pairs = movement.pair_consecutive_events(
        events, isnotnull("previous"), rows_per_piece
    )
    previous_log_id = lag("log_id").over(
        Window.partitionBy("user_id").orderBy("timestamp", "log_id")
    )
    assert_tables_equal(
        pairs.selectExpr("log_id", "previous.log_id AS previous"),
        events.select("log_id", previous_log_id.alias("previous")).dropna(),
    )


def test_rapid_location_change_requires_gap_of_at_most_one_hour(spark):
    events = [
        make_event(at(0, 23, 30)),
        make_event(at(1, 0), location=None),
        make_event(at(1, 0, 30), location="South"),
        make_event(at(1, 1, 30, 1)),
    ]
    [change] = movement.detect_rapid_location_changes(
        make_df(spark, events, EVENTS)
    ).collect()
    assert (change.previous_timestamp, change.timestamp) == (
        at(0, 23, 30),
        at(1, 0, 30),
    )


def test_travel_distance_wraps_across_antimeridian(spark):
    longitudes = {"east": 179.9, "west": -179.9, "far": -89.9}
    sites = [
        {"location": name, "latitude": 0.0, "longitude": value}
        for name, value in longitudes.items()
    ]
    events = make_df(
        spark, [make_event(at(0, 9), location=name) for name in longitudes], EVENTS
    )
    [journey] = movement.detect_impossible_travel(
        events, make_df(spark, sites, SITE_LOCATIONS)
    ).collect()
    assert (journey.location, journey.speed_kmh) == ("far", None)
    assert journey.distance_km == pytest.approx(10_007.54, abs=0.01)


def test_session_start_is_inclusive_and_end_is_exclusive(spark):
    probe_times = (at(0, 9, 0, -1), at(0, 9), at(0, 21), at(1, 9, 0, -1), at(1, 9))
    events = [make_event(at(0, 9), session_duration_min=1440) for _ in range(2)]
    events += [
        make_event(time, location="South", session_duration_min=None)
        for time in probe_times
    ]
    overlaps = sessions.detect_concurrent_sessions(
        make_df(spark, events, EVENTS)
    ).collect()
    assert {row.timestamp: row.open_elsewhere for row in overlaps} == dict.fromkeys(
        probe_times[1:4], 2
    )


def test_adjacent_sessions_merge_and_ending_at_midnight_is_not_overnight(spark):
    starts = (at(0, 23), at(1, 0), at(1, 1, 0, 1), at(2, 23))
    events = make_df(
        spark, [make_event(start, session_duration_min=60) for start in starts], EVENTS
    )
    assert sessions.detect_overnight_sessions(events).collect() == [
        ("ada", at(0, 23), at(1, 1), 2, 0)
    ]


def test_followed_by_login_requires_login_after_burst_within_max_gap(spark):
    logins = {
        "during": at(0, 9, 20),
        "just in time": at(0, 9, 30),
        "too late": at(0, 9, 30, 1),
    }
    events = [
        make_event(at(0, 9, n), user, action_type="FAILED_LOGIN")
        for user in logins
        for n in (0, 10, 20)
    ]
    events += [
        make_event(time, user, action_type="LOGIN") for user, time in logins.items()
    ]
    bursts = sessions.detect_failed_login_bursts(
        make_df(spark, events, EVENTS)
    ).collect()
    assert {row.user_id: row.followed_by_login for row in bursts} == {
        u: u == "just in time" for u in logins
    }


@pytest.mark.parametrize("hours", [1, 2, 24])
def test_staging_lookback_includes_window_start_and_excludes_export_time(spark, hours):
    times = (
        at(1, 3 - hours, 30, -1),
        at(1, 3 - hours, 30),
        at(1, 2, 45),
        at(1, 3, 30, -1),
        at(1, 3, 30),
    )
    events = [make_event(time, action_type="DOWNLOAD") for time in times] + [
        make_event(times[-1], action_type="EXPORT")
    ]
    catalog = make_df(
        spark,
        [{"resource_accessed": "wiki", "is_sensitive": True}] * 2,
        RESOURCE_CATALOG,
    )
    [export] = staging.detect_exports_after_staging(
        make_df(spark, events, EVENTS), catalog, hours
    ).collect()
    assert export[-3:] == (3, times[1], times[3])


@pytest.fixture(scope="module")
def hot_hour_dir(tmp_path_factory) -> str:
    """Write a skewed log of 6,000 events, a third of them from one account in 20 distinct seconds of one hour."""
    rng = random.Random(0)
    user_times = [
        ("robot", at(1, 3, rng.randrange(0, 60, 3), rng.randrange(10**6)))
        for _ in range(2000)
    ]
    user_times += [
        (
            rng.choice(["robot", *"abcdefg"]),
            at(0, 0, rng.randrange(3000), rng.randrange(3)),
        )
        for _ in range(4000)
    ]
    choices = {
        "location": "NS",
        "action_type": ["DOWNLOAD", "EXPORT"],
        "session_duration_min": [1, 3, 90],
        "role": "xxy",
    }
    events = [
        make_event(
            time, user, **{name: rng.choice(values) for name, values in choices.items()}
        )
        for user, time in user_times
    ]
    return write_inputs(
        tmp_path_factory.mktemp("hot-hour"),
        access_logs=events,
        resource_catalog=[
            {"resource_accessed": "wiki", "category": "notes", "is_sensitive": True}
        ],
        role_grants=[{"role": "x", "category": "notes"}],
    )


@pytest.mark.parametrize("name", ["concurrent_sessions", "staged_exports"])
def test_skewed_hour_uses_windows_partitioned_by_second(spark, hot_hour_dir, name):
    result = get_named_queries()[name](spark, hot_hour_dir)
    assert_tables_equal(result, run_reference_sql(hot_hour_dir, name))
    window_specs = re.findall(
        r"windowspecdefinition\(([^)]*timestamp#)",
        result._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert window_specs and all("second#" in spec for spec in window_specs)


def test_skewed_account_has_bounded_chunks_and_role_periods_span_chunks(
    spark, hot_hour_dir
):
    events, *lookup_tables = (
        read_input(spark, hot_hour_dir, name)
        for name in ("access_logs", "resource_catalog", "role_grants")
    )
    assert (
        with_chunk_keys(events, 60)
        .groupBy(CHUNK_KEYS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 60
    )
    assert_tables_equal(
        build_role_periods(events, *lookup_tables, rows_per_piece=60),
        run_reference_sql(hot_hour_dir, "role_history"),
    )


def test_circular_mean_wraps_at_midnight_and_is_null_for_opposite_hours(spark):
    hours = [(23, 1), (22, 22), (1, 1), (6, 18)]
    events = make_df(
        spark,
        [make_event(at(day, hour)) for day, pair in enumerate(hours) for hour in pair],
        EVENTS,
    )
    shifts = (
        circular_shifts(events)
        .orderBy("date")
        .select("circular_hour", "shift_hours", "circular_shift_score")
    )
    assert shifts.collect() == [(22, 2, 0), (1, 2, 1.41), (None, None, 5)]
