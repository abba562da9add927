"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddhours.llm.statements import statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "\0nul\0 inside",
    "no\xa0break\u2003spaces\x85stay\x1cinside",
    "ÉCOLE Straße İstanbul ǅ",
    "漢字かな 😀😀 e\u0301",
    "12 34 !!! $$$",
    "a\n\na\r\n a\na\n \n ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate a text of random words. Each seed produces a distinct text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = "".join(rng.choices("jqwxyz", k=10))
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the rows distributed across a few partitions."""
    return spark.createDataFrame(list(rows), schema)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "result", "odd.name", *column_names)}
    )


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts sorted by `key`, nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key] or 0)
    )


def run_statement(name: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for view_name, df in tables.items():
            connection.register(view_name, df.toArrow())
        return connection.sql(statement(name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", get_executed_plan(df))
