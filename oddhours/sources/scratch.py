"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from oddhours.session import setting
from oddhours.sources.files import resolve_hadoop_path

Save = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddhours-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the cluster's shared folder, `spark.checkpoint.dir`."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/oddhours/{prefix}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back to truncate its lineage.

    Unlike a checkpoint, a written table has a known size, so later joins broadcast it only if it is small.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit.

    Shuffle files are cleaned up after each write. Use `materialize` for results that must outlive the block.
    """
    scratch_dir = new_scratch_path(spark, "work")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            yield lambda rows: _write_and_read(
                rows, f"{scratch_dir}/{uuid.uuid4().hex}"
            )
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
