"""Incremental daily scoring from stored history, with the same results as a full recompute."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from oddhours.config import DEFAULT_CONFIG, ScoringConfig
from oddhours.functions.clock import date_literal
from oddhours.jobs.event_log import daily_table, score_table
from oddhours.operators.activity import daily_activity, drop_null_dates
from oddhours.operators.baseline import MEASURED_COLUMNS, get_latest_rows
from oddhours.operators.scoring import score_days
from oddhours.schemas import DAILY, DAY_KEYS, select_fields
from oddhours.sources.table import Table

_HISTORY_SCHEMA = select_fields(DAILY, [*DAY_KEYS, *MEASURED_COLUMNS])


def get_latest_date(df: DataFrame) -> date | None:
    """Return the maximum `date`, or None if there are no dates."""
    return df.agg(F.max("date")).first()[0]


def _get_as_of_date(table: Table) -> date:
    return date.fromisoformat(table.mark("as_of", date.min.isoformat()))


class DailyHistoryStore:
    """Per-user daily rows with non-null dates, stored so that baseline cost stays constant as the log grows.

    `daily` is partitioned by date. `snapshot` holds each user's latest rows as of a recent date, regardless
    of their age, so scoring reads only the snapshot and the few partitions after it. It is refreshed every
    `depth` days, and ignored once a partition it covers has been rewritten. `opening` is the initial
    snapshot, covering everything before the history began.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: ScoringConfig = DEFAULT_CONFIG
    ) -> None:
        self.config = config
        self.depth = max(config.lookback, config.min_history)
        self.daily = daily_table(spark, folder)
        self.opening = Table(spark, f"{folder}/history/opening", _HISTORY_SCHEMA)
        self.snapshot = Table(
            spark, f"{folder}/history/last_{self.depth}_days", _HISTORY_SCHEMA
        )
        if self.opening.mark("depth", self.depth) < self.depth:
            raise ValueError(
                f"the history in {folder} was started for a shorter lookback"
            )

    def start(self, daily_df: DataFrame) -> date:
        """Create the initial snapshot if it is missing and return its as-of date. Only later dates can be added."""
        if not self.opening.exists():
            as_of = get_latest_date(daily_df) or date.min
            self.opening.replace(
                get_latest_rows(drop_null_dates(daily_df), self.depth),
                as_of=as_of.isoformat(),
                depth=self.depth,
            )
        return _get_as_of_date(self.opening)

    def record(self, daily_df: DataFrame, dates: list[date]) -> None:
        """Overwrite the given date partitions with `daily_df`, refreshing the snapshot first if needed."""
        first_date = min(dates)
        start_date = _get_as_of_date(self.opening)
        if first_date <= start_date:
            raise ValueError(
                f"{first_date} is not after the history's start date, {start_date}"
            )
        previous_date = first_date - timedelta(1)
        if (
            len(self._dates(_get_as_of_date(self._base(first_date)), previous_date))
            >= self.depth
        ):
            latest_rows = get_latest_rows(
                self._rows(first_date, previous_date), self.depth
            )
            self.snapshot.replace(
                latest_rows,
                as_of=previous_date.isoformat(),
                source=self._source(previous_date),
            )
        self.daily.replace_dates(daily_df, dates)

    def scores(self, first_date: date, last_date: date) -> DataFrame:
        """Score the recorded days from `first_date` to `last_date`, inclusive."""
        return score_days(self._rows(first_date, last_date), self.config).filter(
            col("date") >= date_literal(first_date)
        )

    def _dates(self, after_date: date, last_date: date) -> list[date]:
        return [
            day for day in self.daily.dates() if day and after_date < day <= last_date
        ]

    def _source(self, last_date: date) -> str:
        return self.daily.fingerprint(self._dates(date.min, last_date))

    def _base(self, day: date) -> Table:
        as_of = _get_as_of_date(self.snapshot)
        is_snapshot_valid = as_of < day and self.snapshot.mark(
            "source"
        ) == self._source(as_of)
        return self.snapshot if is_snapshot_valid else self.opening

    def _rows(self, first_date: date, last_date: date) -> DataFrame:
        """Read the history needed to score `first_date`, plus all rows from then through `last_date`."""
        base_snapshot = self._base(first_date)
        incremental_rows = self.daily.read(
            self._dates(_get_as_of_date(base_snapshot), last_date)
        )
        return incremental_rows.unionByName(
            base_snapshot.read(), allowMissingColumns=True
        )


def score_date(
    events: DataFrame,
    run_date: date,
    folder: str,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> Table:
    """Run the daily job: aggregate the events for `run_date` into the history and overwrite that date's scores.

    Events from other dates are not read. Both writes overwrite the date partition, so the job is idempotent.
    If a date's events have changed since its first run, rerun the later dates as well.
    """
    history = DailyHistoryStore(events.sparkSession, folder, config)
    scores = score_table(events.sparkSession, folder)
    history.record(
        daily_activity(events.filter(col("date") == date_literal(run_date))), [run_date]
    )
    scores.replace_dates(history.scores(run_date, run_date), [run_date])
    return scores
