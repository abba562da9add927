"""Run ad hoc SQL queries against a store."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.jobs.event_log import read_event_log
from oddhours.operators.views import publish_views


def run_statement(
    spark: SparkSession,
    folder: str,
    statement: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Answer a query over `access_logs`, `user_daily_activity` and `threat_scores`, as the folder's log now stands.

    Any other kind of statement, such as INSERT or DROP, is refused before it runs.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException as error:
        raise ValueError(f"not a query: {error}") from None
    # Clone the session so that these views do not collide with those of other statements.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    publish_views(read_event_log(session, folder), config)
    return session.sql(statement)
