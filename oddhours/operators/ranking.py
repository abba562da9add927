"""Top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from oddhours.sources.scratch import materialize


def build_rank_order(score_column: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of score descending, then each tie-breaker ascending, all with nulls last."""
    return [desc_nulls_last(score_column), *map(asc_nulls_last, tie_breakers)]


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows overall, ranked in a leading `place` column. Each task emits at most `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, ranked in `place`.

    Spark applies the limit in every task before the shuffle, so a very large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global, 1-based row number as a leading `position` column.

    Each range partition is numbered independently and then offset, so the global window sees one row per partition.
    """
    partitioned = materialize(
        df.orderBy(*order_by).selectExpr(
            "struct(*) AS row",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    stats = partitioned.groupBy("part").agg(
        count("*").alias("rows"), F.max("serial").alias("last_serial")
    )
    offsets = stats.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - col("last_serial")).alias(
            "shift"
        ),
    )
    return partitioned.join(offsets, "part").selectExpr(
        "serial + shift AS position", "row.*"
    )
