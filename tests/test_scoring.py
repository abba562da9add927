import random

import pytest
from pyspark.sql.functions import col, lit

from oddhours import ScoringConfig, daily_activity, score_days, score_events
from oddhours.config import DEFAULT_CONFIG, SIGNALS
from oddhours.operators.scoring import with_composite_score
from oddhours.operators.trusted_baseline import score_against_trusted_days
from oddhours.plans.common import load_daily_activity, load_events
from oddhours.schemas import DAILY, EVENTS, SCORES
from tests.exact_model import score_all, scores_by_key
from tests.support import assert_tables_equal, at, make_event, make_df, collect_records


def days(user_id: str = "ada", **series: list) -> list[dict]:
    """Build consecutive daily rows for one user, overriding low-activity defaults with per-column value lists."""
    defaults = dict.fromkeys(DAILY.names)
    defaults |= dict.fromkeys(
        ("off_hours_events", "downloads", "exports", "failed_logins"), 0
    )
    defaults |= {
        "user_id": user_id,
        "daily_events": 5,
        "avg_login_hour": 10.0,
        "unique_locations": 1,
    }
    return [
        defaults | dict(zip(series, values), date=at(n).date())
        for n, values in enumerate(zip(*series.values()))
    ]


def collect_scores(
    spark, daily_rows: list[dict], config: ScoringConfig = DEFAULT_CONFIG
) -> list[dict]:
    return sorted(
        collect_records(score_days(make_df(spark, daily_rows, DAILY), config)),
        key=lambda row: row["date"],
    )


def test_rollup_counts_case_sensitive_actions_and_distinct_values(spark):
    events = [
        make_event(
            at(5, 6, 59),
            action_type="DOWNLOAD",
            resource_accessed="a",
            session_duration_min=30,
        ),
        make_event(
            at(5, 7),
            action_type="download",
            resource_accessed="b",
            session_duration_min=None,
        ),
        make_event(
            at(5, 19, 59),
            action_type="FAILED_LOGIN",
            resource_accessed="a",
            location=None,
            is_insider_threat=1,
        ),
    ]
    [row] = daily_activity(make_df(spark, events, EVENTS)).collect()
    assert row[5:] == (3, 1, 10.67, 1, 0, 0, 1, 30, 2, 1, 1)


def test_scores_match_hand_calculated_week(spark):
    week = days(
        daily_events=[4, 6, 5, 7, 30, 2, 9],
        off_hours_events=[0, 1, 0, 1, 20, 0, 5],
        downloads=[0, 1, 0, 1, 12, 0, 3],
        avg_login_hour=[10, 12, 11, 9, 2, 10.5, 18],
        unique_locations=[1, 1, 1, 2, 3, 1, 1],
        failed_logins=[0, 1, 0, 3, 5, 0, 2],
    )
    assert [
        [row[c] for c in (*SIGNALS, "threat_score", "threat_tier")]
        for row in collect_scores(spark, week)
    ] == [
        [0, 0.8, 0.6, 0, 0, 0.8, 9.6, "LOW"],
        [0, 0, 0, 0, 0, 0, 0, "LOW"],
        [2, 3, 3, 2, 1.5, 1.5, 55.8, "HIGH"],
        [5, 5, 5, 5, 1.5, 2, 100, "CRITICAL"],
        [0, 0, 0, 0.43, 0, 0, 1.3, "LOW"],
        [0, 1.36, 1.29, 2.47, 0, 0.8, 24, "MEDIUM"],
    ]


EDGE_CASES = {
    "an old spike is still in the frame": (
        {"daily_events": [100, *[4, 6] * 6, 4, 8]},
        "access_spike_score",
        0,
    ),
    "an old spike has left the frame": (
        {"daily_events": [100, *[4, 6] * 6, 4, 8, 8]},
        "access_spike_score",
        2.21,
    ),
    "no spread": ({"daily_events": [5, 5, 5, 500]}, "access_spike_score", 0),
    "no spread at a huge volume": (
        {"daily_events": [10**11 + 1] * 9 + [10**12]},
        "stddev_events",
        0,
    ),
    "little spread at a huge volume": (
        {"daily_events": [10**11 + n for n in (1, 2, 3, 4)]},
        "access_spike_score",
        2,
    ),
    "off-hours at the cut-off": (
        {"off_hours_events": [1, 0, 0, 0, 0, 1]},
        "off_hours_score",
        0.8,
    ),
    "off-hours above the cut-off": (
        {"off_hours_events": [1, 0, 0, 0, 1]},
        "off_hours_score",
        4,
    ),
    "exfiltration at the cut-off": ({"exports": [3, *[0] * 9, 1]}, "exfil_score", 0.6),
    "a ratio of exactly 1.005": ({"downloads": [200, 201]}, "exfil_score", 1.01),
    "a negative half": ({"off_hours_events": [8, -1]}, "off_hours_score", -0.13),
    "a steady user": (
        {"off_hours_events": [1] * 3, "downloads": [1] * 3},
        "threat_score",
        11,
    ),
    "no off-hours flags": ({"off_hours_events": [0, None]}, "off_hours_score", 5),
    "no hour": ({"avg_login_hour": [9, 10, None]}, "time_shift_score", 5),
    "no hour and no spread": (
        {"avg_login_hour": [9.1, 9.1, 9.1, None]},
        "time_shift_score",
        0,
    ),
}


@pytest.fixture(scope="module")
def last_days(spark) -> dict[str, dict]:
    daily_rows = [
        day
        for case, (series, _, _) in EDGE_CASES.items()
        for day in days(case, **series)
    ]
    return {row["user_id"]: row for row in collect_scores(spark, daily_rows)}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_case(last_days, case):
    _, column, expected = EDGE_CASES[case]
    assert last_days[case][column] == expected


def test_tier_is_derived_from_rounded_score(spark):
    signal_hundredths = [
        (0, 398, 0, 0, 0, 0),
        (0, 399, 0, 0, 0, 0),
        (500, 399, 0, 0, 0, 0),
        (500, 399, 500, 0, 0, 0),
    ]
    rows = with_composite_score(
        spark.createDataFrame(signal_hundredths, SIGNALS), DEFAULT_CONFIG
    ).collect()
    assert [row[-2:] for row in rows] == [
        (19.9, "LOW"),
        (20, "MEDIUM"),
        (40, "HIGH"),
        (70, "CRITICAL"),
    ]


def test_config_overrides_lookback_min_history_and_weights(spark):
    config = ScoringConfig(lookback=2, min_history=3, weights=(0, 0, 100, 0, 0, 0))
    assert [
        row["threat_score"]
        for row in collect_scores(spark, days(downloads=[90, 1, 3, 5]), config)
    ] == [50]


@pytest.mark.parametrize(
    "settings", [{"lookback": 0}, {"min_history": 0}, {"weights": (1, 2)}]
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        ScoringConfig(**settings)


def test_scores_match_exact_model_on_rounding_ties(spark):
    rng, daily_rows = random.Random(7), []
    for user in range(300):
        scale = rng.choice([1, 1, 7, 10**4 + 1, 10**9 + 7])
        daily_rows += days(
            f"user{user}",
            daily_events=[scale * rng.choice([8, 8, 16, 17]) for _ in range(18)],
            off_hours_events=[
                rng.choice([None, 0, 0, scale, 8 * scale]) for _ in range(18)
            ],
            downloads=[rng.choice([0, 0, 1, 16]) for _ in range(18)],
            avg_login_hour=[
                rng.choice([None, 9.1, 9.1, 9.18, 9.11]) for _ in range(18)
            ],
            failed_logins=[rng.randrange(7) for _ in range(18)],
        )
    assert scores_by_key(collect_scores(spark, daily_rows)) == score_all(daily_rows)


def test_labels_row_order_and_later_days_do_not_affect_scores(spark, awkward_dir):
    events_df = load_events(spark, awkward_dir)
    before_cutoff = col("date") < at(20).date()
    perturbed_df = (
        events_df.filter(before_cutoff)
        .withColumn("is_insider_threat", lit(1))
        .repartition(7)
    )
    scores_df = score_events(events_df)
    assert scores_df.schema.toNullable() == SCORES
    assert_tables_equal(
        score_events(perturbed_df).drop("is_insider_threat"),
        scores_df.filter(before_cutoff).drop("is_insider_threat"),
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_trusted_baseline_scores_match_exact_model(spark, request, inputs):
    daily_df = load_daily_activity(spark, request.getfixturevalue(inputs))
    rows = collect_records(score_against_trusted_days(daily_df))
    assert scores_by_key(rows) == score_all(collect_records(daily_df), trusted_below=40)
    assert all(
        row["trusted"] == (row["threat_score"] < 40) and 1 <= row["history_rows"] <= 14
        for row in rows
    )


def test_surge_spanning_arrow_batches_is_excluded_from_baseline(spark):
    surge = [0, 0, *[9] * 12_000]
    rows = collect_records(
        score_against_trusted_days(
            make_df(spark, days(downloads=surge, off_hours_events=surge), DAILY)
        )
    )
    assert {
        (row["threat_score"], row["history_rows"]) for row in rows if not row["trusted"]
    } == {(55, 2)}
    assert sum(row["trusted"] for row in rows) == 1
