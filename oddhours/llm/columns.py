"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def window_starts(items: Column, width: int) -> Column:
    """Return the 1-based start of each sliding window of `width` items. A shorter array yields one window."""
    return sequence(lit(1), greatest(size(items) - width + 1, lit(1)))


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns of the same name."""
    wrapped = rows.select(struct("*").alias("row"), struct_col.alias("result"))
    return unwrap_rows(
        wrapped,
        **{
            name: col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        }
    )


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add temporary columns beside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Undo `wrap_rows` and append `new_cols`, replacing existing columns of the same name."""
    retained = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained),
        *(column.alias(name) for name, column in new_cols.items())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
