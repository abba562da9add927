"""Archive the events of flagged users as evidence."""

from pyspark.sql import DataFrame, SparkSession

from oddhours.operators.evidence import find_manifest_mismatches, build_manifest
from oddhours.sources.scratch import materialize
from oddhours.sources.table import Table, store


class ArchiveIntegrityError(RuntimeError):
    """Raised when an archive's events do not match its manifest."""


def verify_archive(spark: SparkSession, folder: str) -> None:
    """Raise `ArchiveIntegrityError` if any archived event was added, removed or changed."""
    events, manifest = (
        Table.open(spark, f"{folder}/{name}").read() for name in ("archive", "manifest")
    )
    mismatch_count = find_manifest_mismatches(events, manifest).count()
    if mismatch_count:
        raise ArchiveIntegrityError(
            f"the events of {mismatch_count} users in {folder} do not match the manifest"
        )


def archive_evidence(
    events: DataFrame, flagged_users: DataFrame, folder: str
) -> DataFrame:
    """Copy all events of `flagged_users` into `folder`, verify the copy and return its manifest.

    The manifest is built from the source and written last, as the commit marker. Once it exists, the
    archive is only verified and never rewritten.
    """
    spark = events.sparkSession
    manifest_table = Table(
        spark, f"{folder}/manifest", build_manifest(events).schema.toNullable()
    )
    if not manifest_table.exists():
        evidence = events.join(
            materialize(flagged_users), "user_id", "left_semi"
        ).select(events.columns)
        store(evidence, f"{folder}/archive")
        manifest_table.replace(build_manifest(evidence))
    verify_archive(spark, folder)
    return manifest_table.read()
