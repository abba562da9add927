"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

_BROADCAST_THRESHOLD_BYTES = 8 << 20
_CHEAP_SHUFFLE_BYTES = 4 << 20
_SIEVE_ADDRESS_BITS = 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the named columns using null-safe equality.

    Every report treats a null name, department or date as its own group, so null keys must match.
    """
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_aggregate(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys while allowing skew join optimization.

    A plain join would reuse the aggregate's partitioning, and adaptive query execution splits skewed partitions
    only if both sides are shuffled for the join. Null-safe keys hash differently, which forces this
    at the cost of one extra shuffle of the smaller side.
    """
    return join_null_safe(rows, totals, keys, how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of ids and counts if its files are small enough."""
    return (
        broadcast(table)
        if _estimate_size_bytes(table) <= _BROADCAST_THRESHOLD_BYTES
        else table
    )


def is_cheap_to_shuffle(rows: DataFrame) -> bool:
    """Return whether the source files are so small that a shuffle costs less than an extra job to avoid it."""
    return _estimate_size_bytes(rows) <= _CHEAP_SHUFFLE_BYTES


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches on all columns of `keys`.

    Only the possible matches need an exact join, and rows with equal keys stay together. The Bloom filter has
    a bounded size, so it can be broadcast for any number of keys; more keys only raise the false positive rate.
    """
    if is_cheap_to_shuffle(rows):
        return rows, rows.limit(0)
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _SIEVE_ADDRESS_BITS})")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    typed_keys = keys.select(
        *(
            col(key).try_cast(rows.schema[key].dataType).alias(key)
            for key in keys.columns
        )
    )
    bloom_filter = typed_keys.groupBy(word_index.alias("sieve_address")).agg(
        expr(f"bit_or({bitmask_sql}) AS sieve_bits")
    )
    probed = rows.join(
        broadcast(bloom_filter), word_index == col("sieve_address"), "left"
    )
    might_match = expr(f"(({bitmask_sql}) & ~coalesce(sieve_bits, 0L)) = 0")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)
