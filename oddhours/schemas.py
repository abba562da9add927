"""Schemas of the tables that the library reads and writes. All timestamps are wall-clock times (no time zone)."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from oddhours.config import SIGNALS

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new columns."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


EVENTS = build_schema(
    log_id=BIGINT,
    user_id=STRING,
    employee_name=STRING,
    department=STRING,
    role=STRING,
    timestamp=TIMESTAMP,
    date=DATE,
    hour_of_day=INT,
    day_of_week=STRING,
    week_number=INT,
    resource_accessed=STRING,
    action_type=STRING,
    location=STRING,
    session_duration_min=INT,
    is_off_hours=INT,
    is_weekend=INT,
    is_insider_threat=INT,
)
CALENDAR_COLUMNS = (
    "date",
    "hour_of_day",
    "day_of_week",
    "week_number",
    "is_off_hours",
    "is_weekend",
)
UNLABELLED_EVENTS = drop_fields(EVENTS, "is_insider_threat")

FEED = build_schema(
    *drop_fields(UNLABELLED_EVENTS, *CALENDAR_COLUMNS), received_at=TIMESTAMP
)
CSV_LINES = build_schema(line_id=BIGINT, file_name=STRING, line=STRING)
CORRECTIONS = build_schema(
    *build_schema(change_id=BIGINT, changed_at=TIMESTAMP, change_type=STRING), *EVENTS
)
WATCH_CASES = build_schema(
    case_id=BIGINT,
    user_id=STRING,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    reason=STRING,
)
RESOURCE_CATALOG = build_schema(
    resource_accessed=STRING, category=STRING, is_sensitive=BOOLEAN
)
ROLE_GRANTS = build_schema(role=STRING, category=STRING)
BUSINESS_CALENDAR = build_schema(
    department=STRING, start_date=DATE, end_date=DATE, reason=STRING
)
SITE_LOCATIONS = build_schema(location=STRING, latitude=DOUBLE, longitude=DOUBLE)

# A mid-day department or name change gives a user multiple rows for the same date.
DAY_KEYS = ("user_id", "employee_name", "department", "date", "week_number")

DAILY = build_schema(
    *select_fields(EVENTS, DAY_KEYS),
    daily_events=BIGINT,
    off_hours_events=BIGINT,
    avg_login_hour=DOUBLE,
    downloads=BIGINT,
    exports=BIGINT,
    deletes=BIGINT,
    failed_logins=BIGINT,
    max_session_min=INT,
    unique_resources=BIGINT,
    unique_locations=BIGINT,
    is_insider_threat=INT,
)

BASELINES = (
    "baseline_avg_events",
    "baseline_off_hours",
    "baseline_exfil",
    "stddev_events",
    "baseline_avg_hour",
    "stddev_hour",
)

SCORES = build_schema(
    *DAILY,
    **dict.fromkeys((*BASELINES, *SIGNALS), DOUBLE),
    threat_score=DOUBLE,
    threat_tier=STRING,
)

# Column order of the score extract that dashboards read.
SCORE_EXTRACT = select_fields(
    SCORES,
    [
        *DAY_KEYS,
        "daily_events",
        "off_hours_events",
        "avg_login_hour",
        "downloads",
        "exports",
        "deletes",
        "failed_logins",
        "unique_resources",
        "unique_locations",
        "max_session_min",
        "baseline_avg_events",
        "baseline_off_hours",
        "baseline_exfil",
        *SIGNALS,
        "threat_score",
        "threat_tier",
        "is_insider_threat",
    ],
)
