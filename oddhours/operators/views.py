"""Temporary views for analysts who work in SQL."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.operators.activity import daily_activity
from oddhours.operators.scoring import score_days

# Drill down from each HIGH or CRITICAL day to the user's events by action type.
FLAGGED_DAY_ACTIONS_SQL = """
    WITH first_days AS (SELECT user_id, min(date) AS active_since FROM user_daily_activity GROUP BY user_id)
    SELECT day.user_id, day.employee_name, day.department, day.date, day.week_number, action_type, threat_score,
           count(*) AS events, count(DISTINCT resource_accessed) AS resources, min(log_id) AS first_log_id, active_since
    FROM (SELECT * FROM threat_scores JOIN first_days USING (user_id) WHERE threat_score >= 40) AS day
    JOIN access_logs AS event
        ON event.user_id = day.user_id AND event.employee_name <=> day.employee_name
        AND event.department <=> day.department AND event.date <=> day.date AND event.week_number <=> day.week_number
    GROUP BY ALL
"""


def publish_views(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Create or replace the session's views `access_logs`, `user_daily_activity` and `threat_scores`."""
    events.createOrReplaceTempView("access_logs")
    daily_activity(events).createOrReplaceTempView("user_daily_activity")
    score_days(
        events.sparkSession.table("user_daily_activity"), config
    ).createOrReplaceTempView("threat_scores")


def summarise_departments(spark: SparkSession) -> DataFrame:
    """Aggregate activity and scores per department from the published views."""
    return spark.sql("""
        WITH activity AS (
            SELECT department, count(DISTINCT user_id) AS users, count(*) AS daily_rows,
                   sum(daily_events) AS events
            FROM user_daily_activity GROUP BY department
        ), scored AS (
            SELECT department, count(*) AS scored_rows, count_if(threat_tier = 'CRITICAL') AS critical_rows,
                   max(threat_score) AS peak_threat_score
            FROM threat_scores GROUP BY department
        )
        SELECT activity.*, coalesce(scored_rows, 0) AS scored_rows,
               coalesce(critical_rows, 0) AS critical_rows, peak_threat_score
        FROM activity LEFT JOIN scored ON activity.department <=> scored.department
        """)
