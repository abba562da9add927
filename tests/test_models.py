"""Validate the ML models against reference implementations and held-out outcomes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from oddhours.config import SIGNAL_MAXIMA, SIGNALS
from oddhours.models.classifier import predict_insider_probability
from oddhours.models.clusters import cluster_users
from oddhours.models.forecast import (
    backtest_summary,
    forecast_escalation,
    weekly_forecasts,
)
from oddhours.models.roles import choose_roles, mine_roles, infer_user_needs
from oddhours.models.surprise import rank_first_accesses
from oddhours.models.weights import learn_weights
from oddhours.plans import learning
from oddhours.plans.common import load_events, load_scores
from oddhours.schemas import DAY_KEYS, EVENTS, FEED, RESOURCE_CATALOG, ROLE_GRANTS
from oddhours.sources.inputs import read_input
from oddhours.sources.scratch import materialize
from tests.support import (
    compute_roc_auc,
    assert_tables_equal,
    at,
    make_event,
    run_reference_sql,
    make_df,
    collect_records,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_learned_weights_match_newtons_method(sample_scores):
    labelled_days = sample_scores.filter("is_insider_threat IN (0, 1)").toArrow()
    labels = labelled_days["is_insider_threat"].to_numpy()
    x = np.column_stack(
        [
            *(100 * labelled_days[s].to_numpy() / SIGNAL_MAXIMA[s] for s in SIGNALS),
            np.ones(len(labels)),
        ]
    )
    penalty = np.diag([0.001] * 6 + [0])
    solution = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ solution))
        gradient = x.T @ (p - labels) / len(x) + penalty @ solution
        solution -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + penalty, gradient
        )
    terms = learn_weights(sample_scores).collect()
    assert [row.coefficient for row in terms] == pytest.approx(solution, abs=0.001)
    assert [(row.term, row.hand_weight) for row in terms] == list(
        zip([*SIGNALS, "intercept"], [20, 25, 30, 15, 5, 5, None])
    )
    assert {row[-2:] for row in terms} == {(len(labels), labels.sum())}


def test_learned_weights_are_null_for_single_class_input(sample_scores):
    assert {
        row.coefficient
        for row in learn_weights(
            sample_scores.filter("is_insider_threat = 0")
        ).collect()
    } == {None}


def test_classifier_matches_or_beats_peak_score_without_label_leakage(sample_scores):
    predictions = collect_records(predict_insider_probability(sample_scores))
    assert {row["fold"] for row in predictions} == set(range(5))
    assert compute_roc_auc(predictions, "probability", "label") >= compute_roc_auc(
        predictions, "peak_threat_score", "label"
    )
    fold_probabilities = {
        row["user_id"]: row["probability"] for row in predictions if row["fold"] == 0
    }
    relabelled = when(col("user_id").isin(*fold_probabilities), 1).otherwise(
        col("is_insider_threat")
    )
    rerun_rows = (
        predict_insider_probability(
            sample_scores.withColumn("is_insider_threat", relabelled)
        )
        .filter("fold = 0")
        .collect()
    )
    assert {row.user_id: row.probability for row in rerun_rows} == fold_probabilities


def test_classifier_scores_every_user_on_edge_case_data(spark, awkward_dir):
    predictions_df = learning.insider_classifier(spark, awkward_dir)
    users_df = predictions_df.selectExpr(
        "user_id", "peak_threat_score AS peak", "label = 1 AS labelled"
    )
    assert_tables_equal(users_df, run_reference_sql(awkward_dir, "user_peaks"))
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_forecast_reports_too_few_cases(spark, awkward_dir):
    rows = learning.escalation_forecast(spark, awkward_dir).collect()
    assert {(row.status, row.probability) for row in rows} == {
        ("too_few_cases", None),
        ("already_critical", None),
    }


def test_backtest_outcomes_match_reference_sql(spark, data_dir):
    backtest_df = learning.escalation_backtest(spark, data_dir)
    assert_tables_equal(
        backtest_df.drop("probability"),
        run_reference_sql(data_dir, "escalation_outcomes"),
    )


@pytest.fixture(scope="module")
def large_scores(spark, large_sample_dir):
    """Return scores for the large sample; the smaller samples have too few escalations to train a forecast."""
    return materialize(load_scores(spark, large_sample_dir))


@pytest.fixture(scope="module")
def backtest(large_scores):
    return materialize(weekly_forecasts(large_scores))


def test_forecast_is_accurate_on_held_out_weeks(backtest):
    assert backtest.filter(
        "isnull(probability) != (already_critical OR earlier_cases < 20)"
    ).isEmpty()
    weeks = (
        backtest_summary(backtest)
        .filter("NOT too_few_cases")
        .orderBy("cutoff")
        .collect()
    )
    for week in weeks:
        rows = collect_records(
            backtest.filter((col("cutoff") == week.cutoff) & ~col("already_critical"))
        )
        for predictor in ("probability", "recent_peak"):
            assert week[f"{predictor}_roc_area"] == pytest.approx(
                compute_roc_auc(rows, predictor, "escalated"), abs=1e-3
            )
    assert weeks[-1].probability_roc_area > max(0.75, weeks[-1].recent_peak_roc_area)
    assert (
        sum(week.probability_roc_area - week.recent_peak_roc_area for week in weeks) > 0
    )


def test_backtest_does_not_leak_future_data(large_scores, backtest):
    cutoff = backtest.agg(F.max("cutoff")).first()[0]
    backtest_probabilities = dict(
        backtest.filter(col("cutoff") == cutoff)
        .select("user_id", "probability")
        .dropna()
        .collect()
    )
    as_of_forecast_df = forecast_escalation(
        large_scores.filter(col("date") <= cutoff)
    ).select("user_id", "probability")
    assert backtest_probabilities and dict(
        as_of_forecast_df.dropna().collect()
    ) == pytest.approx(backtest_probabilities, abs=1e-6)


def test_forecast_is_calibrated_for_constant_escalation_rate(spark):
    # Synthetic scores: a user's activity drifts for three weeks, with or without ending in a CRITICAL day.
    days_left = "pmod(xxhash64(user_id), 400) - day"
    scores_df = (
        spark.range(1500 * 70)
        .selectExpr(
            "string(id div 70) AS user_id",
            "int(id % 70) AS day",
            "pmod(xxhash64(id), 30) AS noise",
        )
        .selectExpr(
            "user_id",
            "date_add(DATE '2026-01-01', day) AS date",
            f"double(IF({days_left} = 0 AND user_id % 3 > 0, 80, noise)) AS threat_score",
            "10L AS daily_events",
            f"noise % 3 + IF({days_left} BETWEEN 0 AND 21, 3, 0) AS off_hours_events",
            "noise % 2 AS downloads",
            "0L AS exports",
        )
    )
    weeks = backtest_summary(
        materialize(weekly_forecasts(scores_df, [2, 3, 4]))
    ).collect()
    assert all(
        week.probability_roc_area > 0.9 > week.recent_peak_roc_area for week in weeks
    )
    assert sum(week.expected_cases for week in weeks) == pytest.approx(
        sum(week.observed_cases for week in weeks), rel=0.25
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    users = learning.behaviour_clusters(spark, data_dir).toArrow()
    features_sql = """
        SELECT user_id, count(*) AS events,
               count(*) FILTER (is_off_hours = 1) / events AS off_hours_share,
               count(*) FILTER (is_weekend = 1) / events AS weekend_share,
               count(*) FILTER (action_type IN ('DOWNLOAD', 'EXPORT')) / events AS exfil_share,
               count(*) FILTER (action_type = 'FAILED_LOGIN') / events AS failed_login_share
        FROM access_logs GROUP BY user_id"""
    assert_tables_equal(users.drop_columns("cluster"), run_sql(data_dir, features_sql))
    points = np.column_stack([np.log(users["events"]), *users.columns[2:6]])
    points, clusters = (points - points.mean(axis=0)) / points.std(axis=0), users[
        "cluster"
    ].to_numpy()
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    distances = np.stack(
        [
            ((points - points[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in cluster_ids
        ]
    )
    assert (
        set(cluster_ids) <= set(range(8))
        and (distances.argmin(axis=0) == assignments).mean() >= 0.95
    )
    assert (
        distances[assignments, np.arange(len(points))].sum() <= 0.6 * (points**2).sum()
    )


def test_identical_users_share_a_cluster(spark):
    events_df = make_df(spark, [make_event(at(), f"user{n}") for n in range(3)], EVENTS)
    assert len({row.cluster for row in cluster_users(events_df).collect()}) == 1


def test_outliers_match_reference_mahalanobis_distance(spark, data_dir):
    days_by_department = defaultdict(list)
    expected = {}
    for day in collect_records(run_reference_sql(data_dir, "user_daily_activity")):
        days_by_department[day["department"]].append(
            day | {"exfil": day["downloads"] + day["exports"]}
        )
    feature_cols = (
        "daily_events",
        "exfil",
        "deletes",
        "failed_logins",
        "unique_resources",
        "unique_locations",
    )
    for days in days_by_department.values():
        points = np.log1p([[day[column] for column in feature_cols] for day in days])
        points -= points.mean(axis=0)
        inverse_covariance = np.linalg.inv(
            points.T @ points / len(days) + 0.01 * np.eye(6)
        )
        for day, distance in zip(
            days, ((points @ inverse_covariance) * points).sum(axis=1)
        ):
            if distance > 22.46:
                expected[(*(day[key] for key in DAY_KEYS), len(days))] = distance
    outliers = learning.multivariate_day_outliers(spark, data_dir).collect()
    assert expected and {
        row[:-1]: row.squared_distance for row in outliers
    } == pytest.approx(expected, rel=1e-10)


def test_cross_team_access_ranks_as_more_surprising(spark):
    rng, history, feed = random.Random(5), [], []
    for user in range(90):
        team, (held_out, *known) = user % 3, rng.sample(range(12), 10)
        history += [
            make_event(at(), f"user{user}", resource_accessed=f"{team}/{n}")
            for n in known
        ]
        resources = (
            f"{team}/{known[0]}",
            f"{team}/{held_out}",
            f"{(team + 1) % 3}/{held_out}",
            "never seen",
        )
        feed += [
            make_event(at(1, hour), f"user{user}", resource_accessed=name)
            for hour, name in enumerate(resources)
        ]
    ranked = rank_first_accesses(
        make_df(spark, history, EVENTS), make_df(spark, feed * 2, FEED), groups=4
    ).collect()
    rank_counts = Counter((row.first_seen.hour, row.place) for row in ranked)
    assert len(ranked) == 270 and {row.events for row in ranked} == {1}
    assert rank_counts[3, 1] == 90 and rank_counts[2, 2] >= 80


def test_every_first_access_is_ranked(spark, awkward_dir):
    ranked_df = learning.unexpected_access(spark, awkward_dir)
    first_access_sql = "SELECT user_id, resource_accessed FROM siem_feed EXCEPT SELECT user_id, resource_accessed FROM access_logs"
    assert_tables_equal(
        ranked_df.select("user_id", "resource_accessed"),
        run_sql(awkward_dir, first_access_sql).drop_null(),
    )
    rows = ranked_df.collect()
    for row in rows:
        assert row.place == 1 + sum(
            r.user_id == row.user_id and r.surprise_bits > row.surprise_bits
            for r in rows
        )


def test_role_mining_recovers_synthetic_roles_and_ignores_one_off_access(spark):
    job_profiles = {
        "clerk": (6, "abc"),
        "engineer": (5, "de"),
        "both": (2, "abcde"),
        "loner": (1, "f"),
    }
    events = [
        make_event(at(7 * week), f"{job}{n}", resource_accessed=category)
        for job, (user_count, categories) in job_profiles.items()
        for n in range(user_count)
        for category in categories
        for week in range(8)
    ]
    events.append(make_event(at(), "clerk0", resource_accessed="f"))
    catalog_df = make_df(
        spark,
        [{"resource_accessed": name, "category": name} for name in "abcdef"],
        RESOURCE_CATALOG,
    )
    grants_df = make_df(spark, [{"role": "Clerk", "category": "a"}], ROLE_GRANTS)
    members = mine_roles(
        make_df(spark, events, EVENTS), catalog_df, grants_df
    ).collect()
    assert Counter(
        (row.grants, row.role_members, row.new_grants) for row in members
    ) == {
        ("a,b,c", 8, 2): 8,
        ("d,e", 7, 2): 7,
        ("f", 1, 1): 1,
    }


def test_mined_roles_grant_exactly_the_required_access_with_fewer_assignments(
    spark, data_dir
):
    needs = infer_user_needs(
        load_events(spark, data_dir), read_input(spark, data_dir, "resource_catalog"), 4
    ).collect()
    members = learning.role_mining(spark, data_dir).collect()
    grants_by_user = defaultdict(set)
    for row in members:
        grants_by_user[row.user_id].update(row.grants.split(","))
    assert grants_by_user == {row.user_id: set(row.needs) for row in needs}
    assert len(members) <= sum(len(row.needs) for row in needs) / 2


def test_choose_roles_finds_best_role_in_least_frequent_permission_sets(spark):
    pairs = [list(pair) for pair in combinations((f"c{n:02}" for n in range(25)), 2)]
    needs = [(pair,) for pair in pairs * 2] + [
        ([*pair, "x", "y", "z"],) for pair in pairs
    ]
    assert choose_roles(spark.createDataFrame(needs, "needs array<string>"), 1) == [
        ["x", "y", "z"]
    ]
