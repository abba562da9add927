"""Build and verify checksum manifests of each user's events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, sha2, xxhash64

from oddhours.schemas import EVENTS


def build_manifest(events: DataFrame) -> DataFrame:
    """Compute each user's event count, log ID and time ranges, and a `digest` of all event values.

    Four hashes are derived from each row's SHA-256 and summed without overflow. Sums need neither a sort nor
    a single task per user, and unlike XOR they detect a row that is added twice.
    """
    # Length prefixes keep field boundaries unambiguous and distinguish nulls from empty strings.
    encoded_fields = (
        f"coalesce(octet_length(string({name})) || ':' || string({name}), '-')"
        for name in EVENTS.names
    )
    hashed = events.withColumn(
        "row_hash", expr(f"sha2(concat({', '.join(encoded_fields)}), 256)")
    )
    hash_sums = (
        F.sum(xxhash64(lit(seed), "row_hash").cast("decimal(19, 0)"))
        for seed in range(4)
    )
    return hashed.groupBy("user_id").agg(
        count("*").alias("events"),
        F.min("log_id").alias("min_log_id"),
        F.max("log_id").alias("max_log_id"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("digest"),
    )


def find_manifest_mismatches(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the users whose events no longer match the recorded manifest."""
    combined = (
        build_manifest(events)
        .withColumn("side", lit(1))
        .unionByName(manifest.withColumn("side", lit(-1)))
    )
    unmatched = (
        combined.groupBy(manifest.columns)
        .agg(F.sum("side").alias("balance"))
        .filter("balance != 0")
    )
    return unmatched.select("user_id").distinct()
