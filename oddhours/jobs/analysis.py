"""End-to-end analysis job, from exported CSV lines to the score extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.jobs.csv_load import ledger, load_lines
from oddhours.jobs.event_log import event_table, score_table
from oddhours.jobs.publish import export_scores, verify
from oddhours.operators.csv_rules import LINE_KEYS, is_skipped, with_digest
from oddhours.operators.scoring import score_events


class IncompleteLoadError(RuntimeError):
    """Raised when the loaded and quarantined rows do not reconcile with the input."""


def reconcile_load(lines: DataFrame, loaded: DataFrame, rejected: DataFrame) -> None:
    """Raise `IncompleteLoadError` unless each non-skipped line is in exactly one of `loaded` and `rejected`."""
    expected = with_digest(lines.filter(~is_skipped())).select(
        *LINE_KEYS, lit(1).alias("due"), lit(0).alias("found")
    )
    actual = (
        loaded.select(LINE_KEYS)
        .union(with_digest(rejected).select(LINE_KEYS))
        .select("*", lit(0), lit(1))
    )
    counts = (
        expected.union(actual)
        .groupBy(LINE_KEYS)
        .agg(F.sum("due").alias("due"), F.sum("found").alias("found"))
    )
    mismatch_count = counts.filter("due > 0 AND found != due").count()
    if mismatch_count:
        raise IncompleteLoadError(
            f"{mismatch_count} input lines are missing from the load or are in it twice"
        )


def run_analysis(
    lines: DataFrame, folder: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load, reconcile, score, verify and export into `folder`, and return the score extract.

    Every stage is atomic and idempotent, so an interrupted job can be rerun: lines are not loaded
    twice, and scores are reused if the event log and the configuration are unchanged.
    """
    spark = lines.sparkSession
    quarantine_table = load_lines(lines, folder)
    reconcile_load(
        lines,
        ledger(spark, folder).filter("outcome = 'accepted'"),
        quarantine_table.read(),
    )

    log_table = event_table(spark, folder)
    scores = score_table(spark, folder)
    events = log_table.read()
    source_fingerprint = [log_table.fingerprint(), repr(config)]
    if scores.mark("source") != source_fingerprint:
        scores.replace(score_events(events, config), source=source_fingerprint)

    verify(events, scores.read(), folder)
    return export_scores(scores.read(), folder)
