"""Verification reports that validate a load and check that the model separates known threats from other users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    lit,
)

from oddhours.config import CRITICAL, TIERS
from oddhours.functions.exact import rounded_mean_score
from oddhours.functions.labels import NORMAL_GROUP, is_labelled, label_group_name
from oddhours.functions.signals import score_to_tier
from oddhours.operators.ranking import build_rank_order, top_n

_PERSON_KEYS = ("user_id", "employee_name", "department")


def profile_log(events: DataFrame) -> DataFrame:
    """Return one row with the total and labelled counts of events and users, and the date range."""
    user_stats = events.groupBy("user_id").agg(
        count("*").alias("events"),
        F.sum("is_insider_threat").alias("labels"),
        bool_or(is_labelled()).alias("labelled"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return user_stats.selectExpr(
        "coalesce(sum(events), 0) AS total_logs",
        "count(user_id) AS unique_users",
        "sum(labels) AS insider_threat_logs",
        "count_if(labelled) AS insider_threat_users",
        "min(first_date) AS start_date",
        "max(last_date) AS end_date",
    )


def get_peak_scores(scores: DataFrame) -> DataFrame:
    """Return the highest score and its tier for each user, name and department.

    `peak_tier_lexical` is the lexicographic MAX of the tier names, kept for comparison with reports that
    compute it that way. It ranks MEDIUM above CRITICAL, so use `peak_tier` for decisions.
    """
    # MAX over strings needs a sort-based aggregate, so aggregate each name's alphabetical index instead.
    sorted_tiers = lit(sorted(TIERS))
    lexical_max = element_at(
        sorted_tiers,
        F.max(array_position(sorted_tiers, col("threat_tier"))).cast("int"),
    )
    return scores.groupBy(*_PERSON_KEYS).agg(
        F.max("threat_score").alias("peak_threat_score"),
        expr(score_to_tier("max(threat_score)")).alias("peak_tier"),
        lexical_max.alias("peak_tier_lexical"),
        F.max("is_insider_threat").alias("is_insider_threat"),
    )


def get_top_peak_scores(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of `get_peak_scores`. Known threats should rank first."""
    return top_n(
        get_peak_scores(scores),
        build_rank_order("peak_threat_score", *_PERSON_KEYS),
        limit,
    )


def compute_group_separation(scores: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum score for labelled days and for all other days."""
    return scores.groupBy(label_group_name(is_labelled())).agg(
        count_distinct("user_id").alias("user_count"),
        expr(rounded_mean_score()).alias("avg_daily_score"),
        F.max("threat_score").alias("max_daily_score"),
        F.min("threat_score").alias("min_daily_score"),
    )


def compute_weekly_means(scores: DataFrame) -> DataFrame:
    """Compute weekly mean scores for days labelled 1 and days labelled 0, ordered by stored week number."""
    return (
        scores.groupBy("week_number")
        .agg(
            expr(rounded_mean_score("is_insider_threat = 1")).alias(
                "avg_threat_score_insiders"
            ),
            expr(rounded_mean_score("is_insider_threat = 0")).alias(
                "avg_threat_score_normal"
            ),
        )
        .orderBy(asc_nulls_last("week_number"))
    )


def evaluate_checks(
    profile: DataFrame, peaks: DataFrame, separation: DataFrame, weekly_means: DataFrame
) -> DataFrame:
    """Return a pass/fail result for each of the four reports. A check with missing data observes null and fails.

    load: the log is not empty. ranking: labelled users rank highest. separation: no normal day is
    CRITICAL. escalation: labelled days score higher in the last week than in the first.
    """
    return profile.sparkSession.sql(
        """
        WITH observed AS (
            SELECT
                (SELECT double(total_logs) FROM {profile}) AS events,
                (SELECT avg(int(is_insider_threat <=> 1)) FROM {peaks}
                 WHERE place <= (SELECT insider_threat_users FROM {profile})) AS labelled_share,
                (SELECT max_daily_score FROM {separation} WHERE user_group = {normal}) AS normal_peak,
                (SELECT avg_threat_score_insiders FROM {weeks}
                 WHERE week_number = (SELECT weekofyear(end_date) FROM {profile}))
                - (SELECT avg_threat_score_insiders FROM {weeks}
                   WHERE week_number = (SELECT weekofyear(start_date) FROM {profile})) AS rise
        )
        SELECT stack(4,
            'load', events, (events > 0) IS TRUE,
            'ranking', labelled_share, (labelled_share = 1) IS TRUE,
            'separation', normal_peak, (normal_peak < {critical}) IS TRUE,
            'escalation', round(rise, 1), (rise > 0) IS TRUE
        ) AS (check_name, observed, passed)
        FROM observed
        """,
        profile=profile,
        peaks=peaks,
        separation=separation,
        weeks=weekly_means,
        normal=NORMAL_GROUP,
        critical=CRITICAL,
    )
