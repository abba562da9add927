"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddhours.plans.catalog import build_reference_sql
from oddhours.sources.inputs import INPUT_SCHEMAS

MONDAY = datetime(2026, 3, 2)

_log_ids = count(1)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def at(day: int = 0, hour: int = 0, minute: int = 0, microsecond: int = 0) -> datetime:
    """Return the timestamp at the given offset from midnight on `MONDAY`."""
    return MONDAY + timedelta(
        days=day, hours=hour, minutes=minute, microseconds=microsecond
    )


def make_event(timestamp: datetime, user_id: str | None = "ada", **overrides) -> dict:
    """Build a default event with a unique log ID and calendar columns derived from its timestamp."""
    return {
        "log_id": next(_log_ids),
        "user_id": user_id,
        "employee_name": "Made-up Name",
        "department": "Finance",
        "role": "Clerk",
        "timestamp": timestamp,
        "date": timestamp.date(),
        "hour_of_day": timestamp.hour,
        "day_of_week": timestamp.strftime("%A"),
        "week_number": timestamp.isocalendar().week,
        "resource_accessed": "wiki",
        "action_type": "VIEW",
        "location": "North",
        "session_duration_min": 5,
        "is_off_hours": int(not 7 <= timestamp.hour <= 19),
        "is_weekend": int(timestamp.weekday() >= 5),
        "is_insider_threat": 0,
        "received_at": timestamp,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema. Missing keys become null and extra keys are ignored."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL for the named query."""
    return run_sql(data_dir, build_reference_sql(query_name))


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def compute_roc_auc(rows: Iterable[dict], score_col: str, label_col: str) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    rows = list(rows)
    positives, negatives = (
        [row[score_col] for row in rows if bool(row[label_col]) is label]
        for label in (True, False)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))
