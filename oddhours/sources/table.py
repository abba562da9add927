"""Parquet tables with atomic, manifest-based commits.

Spark's `overwrite` deletes the old files before the new ones are committed, and its `append` can leave a
partial write. Each write here therefore goes to a new directory, `<table>/version=...`, and is committed
by creating a small manifest that lists the active directories. A job can rewrite a table while reading
it, and an interrupted job leaves the table unchanged. Old files are never deleted: `superseded` lists
them for a retention policy. A table supports only one writer at a time.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from oddhours.operators.joins import (
    is_cheap_to_shuffle,
    join_null_safe,
    split_by_candidate_keys,
)
from oddhours.session import setting
from oddhours.sources import files

Day = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Keeping one writer open per date lets a task write partitioned output without a shuffle or a sort.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS = 128
_LEAST_ROWS_PER_FILE = 4096
_max_writers_lock = Lock()


def collect_distinct_dates(rows: DataFrame, column: str = "date") -> list[Day]:
    """Collect the distinct values of a date column. Dates have low cardinality, so they fit on the driver."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def _parse_partition_date(folder: str) -> Day:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda rows, other: rows.union(other), dfs)


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`, optionally partitioned by the date column `dated_by`.

    Keyword `marks` on a write are small metadata values, such as the last batch ID, that are committed
    atomically with the data and kept until overwritten. Set `from_files` for rows read directly from files:
    they are cheap to scan twice, and are written without a shuffle if that produces reasonably sized files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the schema and partition column from its latest manifest."""
        manifest = cls(spark, path, StructType())._manifest()
        if not manifest["number"]:
            raise FileNotFoundError(f"no table at {path}")
        return cls(
            spark, path, StructType.fromJson(manifest["schema"]), manifest["dated_by"]
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._manifest_path(1))

    def mark(self, name: str, default=None):
        """Return the latest committed metadata value for `name`, or `default` if it is not set."""
        return self._manifest()["marks"].get(name, default)

    def dates(self) -> set[Day]:
        """Return the partition dates that contain rows."""
        return set(map(_parse_partition_date, self.folders()))

    def folders(self, dates: Iterable[Day] | None = None) -> list[str]:
        """List the active data directories, optionally filtered to the given dates."""
        folders = self._manifest()["folders"]
        if dates is not None:
            requested_dates = set(dates)
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in requested_dates
            ]
        return [f"{self.path}/{folder}" for folder in folders]

    def fingerprint(self, dates: Iterable[Day] | None = None) -> str:
        """Return a hash that changes whenever the table, or one of the given date partitions, is written to."""
        return hashlib.sha256(
            "\n".join(sorted(self.folders(dates))).encode()
        ).hexdigest()

    def superseded(self) -> list[str]:
        """List the directories from earlier or aborted writes that the latest manifest does not reference."""
        manifest = self._manifest()
        next_version = f"version={manifest['number'] + 1:09d}"
        versions = (
            name
            for name in files.list_names(self.spark, self.path, "version=")
            if name < next_version
        )
        written_folders = {
            folder for version in versions for folder in self._folders_of(version)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(written_folders - set(manifest["folders"]))
        ]

    def read(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given dates. Later writes do not affect it."""
        folders = self.folders(dates)
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        if self.dated_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.names)

    def append(self, rows: DataFrame, *, from_files: bool = False, **marks) -> None:
        """Append rows to the table."""
        self._write(
            [(rows, from_files and self._can_stay(rows))], marks, keep=lambda _: True
        )

    def append_new(self, rows: DataFrame, keys: list[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.append(
            join_null_safe(rows, self.read().select(keys), keys, "left_anti")
            if self.exists()
            else rows
        )

    def replace(self, rows: DataFrame, *, from_files: bool = False, **marks) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(
            [(rows, from_files and self._can_stay(rows))], marks, keep=lambda _: False
        )

    def replace_dates(self, rows: DataFrame, dates: Iterable[Day], **marks) -> None:
        """Overwrite the given date partitions with `rows`. A partition may end up empty."""
        replaced_dates = set(dates)
        self._write(
            [(rows, False)],
            marks,
            keep=lambda folder: _parse_partition_date(folder) not in replaced_dates,
        )

    def merge(
        self,
        rows: DataFrame,
        replacing: DataFrame,
        scan_subset: DataFrame | None = None,
        *,
        from_files: bool = False,
    ) -> None:
        """Upsert by deleting existing rows that match `replacing` on all its columns, then inserting `rows`.

        Only affected partitions are rewritten, and only candidate matches are shuffled for the join. `scan_subset`
        can supply the existing rows that may match, to avoid a full scan. The inputs are evaluated more than once.
        """
        keys = replacing.columns
        date_column = self.dated_by
        to_delete = replacing
        if date_column not in keys:
            candidates, _ = split_by_candidate_keys(
                self.read() if scan_subset is None else scan_subset, replacing
            )
            to_delete = join_null_safe(candidates, replacing, keys, "left_semi")
        dates = set(
            collect_distinct_dates(
                to_delete.select(date_column).union(rows.select(date_column)),
                date_column,
            )
        )
        if dates:
            existing = self.read(dates)
            candidates, unchanged = split_by_candidate_keys(existing, replacing)
            parts = [
                (rows, from_files and self._can_stay(rows)),
                (join_null_safe(candidates, replacing, keys, "left_anti"), False),
                (unchanged, not is_cheap_to_shuffle(existing)),
            ]
            self._write(
                parts,
                {},
                keep=lambda folder: _parse_partition_date(folder) not in dates,
            )

    def compact(self) -> None:
        """Compact the small files left by repeated appends, without changing the data."""
        if not self.dated_by:
            self.replace(self.read())
            return
        fragmented = [
            day
            for day, count in Counter(
                map(_parse_partition_date, self.folders())
            ).items()
            if count > 1
        ]
        self.replace_dates(self.read(fragmented), fragmented)

    def _folders_of(self, version: str) -> list[str]:
        if not self.dated_by:
            return [version]
        partitions = files.list_names(
            self.spark, f"{self.path}/{version}", f"{self.dated_by}="
        )
        return [f"{version}/{partition}" for partition in partitions]

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_manifests/{number:09d}.json"

    def _manifest(self) -> dict:
        """Load the latest manifest, using binary search because streaming writes create too many to list."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest:
            return {"number": 0, "folders": [], "marks": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(latest)))

    def _can_stay(self, rows: DataFrame) -> bool:
        """Return whether a write can skip the shuffle: few enough dates per task and enough rows per average file."""
        if not self.dated_by or is_cheap_to_shuffle(rows):
            return False
        by_file = rows.select(
            spark_partition_id().alias("task"), self.dated_by
        ).groupBy("task", self.dated_by)
        task_stats = (
            by_file.count()
            .groupBy("task")
            .agg(F.count("*").alias("dates"), F.sum("count").alias("rows"))
        )
        within_limits = f"max(dates) < {_MAX_WRITERS} AND sum(rows) >= {_LEAST_ROWS_PER_FILE} * sum(dates)"
        return bool(task_stats.selectExpr(within_limits).first()[0])

    def _write_files(self, parts: list[tuple[DataFrame, bool]], path: str) -> None:
        """Write `(rows, skip_shuffle)` pairs in one job, rebalancing by date unless `skip_shuffle` is set."""

        def write_parquet(*dfs: DataFrame) -> None:
            _union(dfs).write.parquet(
                path, partitionBy=self.dated_by, compression="zstd"
            )

        unshuffled, to_shuffle = [], []
        for rows, skip_shuffle in parts:
            (unshuffled if skip_shuffle else to_shuffle).append(
                rows.selectExpr(*self.schema.names).to(self.schema)
            )
        if not self.dated_by:
            write_parquet(*unshuffled, *to_shuffle)
            return
        # Rebalancing writes a small date partition as one file and splits a large one across tasks.
        rebalanced = (
            [_union(to_shuffle).hint("rebalance", self.dated_by)] if to_shuffle else []
        )
        if unshuffled:
            with _max_writers_lock, setting(
                self.spark, _MAX_WRITERS_SETTING, str(_MAX_WRITERS)
            ):
                write_parquet(*unshuffled, *rebalanced)
        else:
            # Sort explicitly: Spark omits its own sort while another thread has concurrent writers enabled,
            # but needs sorted input once that setting is restored.
            write_parquet(rebalanced[0].sortWithinPartitions(self.dated_by))

    def _write(
        self,
        parts: list[tuple[DataFrame, bool]],
        marks: dict,
        keep: Callable[[str], bool],
    ) -> None:
        previous_manifest = self._manifest()
        number = previous_manifest["number"] + 1
        version = f"version={number:09d}-{uuid.uuid4().hex[:8]}"
        self._write_files(parts, f"{self.path}/{version}")
        manifest = {
            "number": number,
            "schema": self.schema.jsonValue(),
            "dated_by": self.dated_by,
            "folders": [
                *filter(keep, previous_manifest["folders"]),
                *self._folders_of(version),
            ],
            "marks": previous_manifest["marks"] | marks,
        }
        files.write_text(self.spark, self._manifest_path(number), json.dumps(manifest))


def store(rows: DataFrame, path: str, dated_by: str | None = None) -> Table:
    """Create or overwrite the table at `path` with `rows`."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable(), dated_by)
    table.replace(rows)
    return table
