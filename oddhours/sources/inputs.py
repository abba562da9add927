"""Input tables, each read from a `<name>.parquet` file or directory under the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddhours import schemas

INPUT_SCHEMAS = {
    "access_logs": schemas.EVENTS,
    "siem_feed": schemas.FEED,
    "log_csv_lines": schemas.CSV_LINES,
    "log_corrections": schemas.CORRECTIONS,
    "watch_cases": schemas.WATCH_CASES,
    "resource_catalog": schemas.RESOURCE_CATALOG,
    "role_grants": schemas.ROLE_GRANTS,
    "business_calendar": schemas.BUSINESS_CALENDAR,
    "site_locations": schemas.SITE_LOCATIONS,
}


@dataclass(frozen=True)
class StoredInputs:
    """Input source that uses stored `events` as `access_logs` and reads all other tables from `data_dir`."""

    events: DataFrame
    data_dir: str | None = None


def read_input(
    spark: SparkSession, data_dir: str | StoredInputs, table_name: str
) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    if isinstance(data_dir, StoredInputs):
        if table_name == "access_logs":
            return data_dir.events
        if not data_dir.data_dir:
            raise ValueError(
                f"this query also needs a folder with the table {table_name}"
            )
        data_dir = data_dir.data_dir
    schema = INPUT_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{table_name}.parquet")
        .selectExpr(*schema.names)
    )
