"""Queries for event-level detections, access reviews and link analysis of flagged users."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.jobs.archive import archive_evidence
from oddhours.jobs.publish import publish_incidents
from oddhours.operators import access, graph, movement, sessions, staging
from oddhours.operators.peers import find_similar_peers
from oddhours.operators.role_periods import build_role_periods
from oddhours.operators.scoring import get_critical_users, compute_report_scores
from oddhours.plans.common import load_events
from oddhours.sources.inputs import read_input
from oddhours.sources.scratch import new_scratch_path


def rapid_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive events by the same user from different locations within an hour."""
    return movement.detect_rapid_location_changes(load_events(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive events by the same user at sites too far apart to reach in the elapsed time."""
    sites = read_input(spark, data_dir, "site_locations")
    return movement.detect_impossible_travel(load_events(spark, data_dir), sites)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events overlapping the account's session at another location, a sign of shared or stolen credentials."""
    return sessions.detect_concurrent_sessions(load_events(spark, data_dir))


def overnight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of continuous activity that span midnight."""
    return sessions.detect_overnight_sessions(load_events(spark, data_dir))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins that suggest credential testing, and report whether a login followed."""
    return sessions.detect_failed_login_bursts(load_events(spark, data_dir))


def staged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect exports within a day of off-hours sensitive downloads, a sign of data staging and exfiltration."""
    catalog = read_input(spark, data_dir, "resource_catalog")
    return staging.detect_exports_after_staging(load_events(spark, data_dir), catalog)


def sensitive_resource_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensitive categories accessed by labelled and normal users."""
    catalog = read_input(spark, data_dir, "resource_catalog")
    return access.sensitive_breadth(load_events(spark, data_dir), catalog)


def quarterly_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unused grants and out-of-role access per quarter and user."""
    catalog = read_input(spark, data_dir, "resource_catalog")
    grants = read_input(spark, data_dir, "role_grants")
    return access.grant_usage(load_events(spark, data_dir), catalog, grants)


def access_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensitive categories to revoke from each CRITICAL user during their investigation."""
    events = load_events(spark, data_dir)
    catalog = read_input(spark, data_dir, "resource_catalog")
    grants = read_input(spark, data_dir, "role_grants")
    return access.categories_to_restrict(
        events, get_critical_users(compute_report_scores(events)), catalog, grants
    )


def similar_access_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a peer with similar resource access for each user, as a least-privilege benchmark."""
    return find_similar_peers(load_events(spark, data_dir))


def shared_resource_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by off-hours retrieval of the same rarely used resources."""
    events = load_events(spark, data_dir)
    return graph.find_linked_user_groups(
        events, get_critical_users(compute_report_scores(events))
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from CRITICAL users through the resources they retrieved to others who retrieve them."""
    events = load_events(spark, data_dir)
    return graph.propagate_risk(
        events, get_critical_users(compute_report_scores(events))
    )


def evidence_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all events of CRITICAL users and return a manifest for tamper detection."""
    events = load_events(spark, data_dir)
    return archive_evidence(
        events,
        get_critical_users(compute_report_scores(events)),
        new_scratch_path(spark, "evidence"),
    )


def incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the findings of five event-level detections into one incident per user and episode."""
    catalog, sites = (
        read_input(spark, data_dir, name)
        for name in ("resource_catalog", "site_locations")
    )
    return publish_incidents(
        load_events(spark, data_dir),
        catalog,
        sites,
        new_scratch_path(spark, "incidents"),
    )


def role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's role periods and how often they still used their previous role's access."""
    catalog, grants = (
        read_input(spark, data_dir, name)
        for name in ("resource_catalog", "role_grants")
    )
    return build_role_periods(load_events(spark, data_dir), catalog, grants)
