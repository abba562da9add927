"""Registry of named queries and their reference SQL.

Each file in `sql/` defines one expected result in DuckDB's dialect, written for simplicity rather than
scale. The tests compare the Spark output against these statements.
"""

import inspect
import re
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from oddhours.plans import (
    findings,
    investigations,
    learning,
    live,
    reports,
    scoring,
    triage,
    upkeep,
)
from oddhours.plans.common import Query, run_with_store_inputs

QUERY_MODULES = (
    scoring,
    reports,
    findings,
    triage,
    investigations,
    learning,
    upkeep,
    live,
)

_LOG_TABLE = "access_logs"
_TABLE_REF_PATTERN = re.compile(rf"\b(FROM|JOIN) (\w+)(?:\({_LOG_TABLE} := (\w+)\))?")


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_on_store(
    spark: SparkSession, folder: str, query_name: str, data_dir: str | None = None
) -> DataFrame:
    """Run a named query with a store's event log as `access_logs`. Other tables are read from `data_dir`."""
    return run_with_store_inputs(
        spark, folder, get_named_queries()[query_name], data_dir
    )


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def build_reference_sql(query_name: str) -> str | None:
    """Build a query's self-contained SQL over the input tables, or return None if it has no SQL equivalent.

    A SQL file may reference other files by name, which are included as common table expressions (CTEs).
    `FROM threat_scores(access_logs := other)` evaluates that relation with `other` in place of `access_logs`.
    """
    statements, ctes = _load_sql_statements(), {}

    def resolve_relation(relation: str, log_table: str) -> str:
        if relation not in statements:
            return log_table if relation == _LOG_TABLE else relation

        def rewrite_ref(match: re.Match) -> str:
            keyword, ref, override = match.groups()
            return f"{keyword} {resolve_relation(ref, resolve_relation(override, log_table) if override else log_table)}"

        alias = relation if log_table == _LOG_TABLE else f"{relation}_of_{log_table}"
        if alias not in ctes:
            ctes[alias] = (
                f"{alias} AS MATERIALIZED (\n{_TABLE_REF_PATTERN.sub(rewrite_ref, statements[relation])})"
            )
        return alias

    if query_name not in statements:
        return None
    resolve_relation(query_name, _LOG_TABLE)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {query_name}"
