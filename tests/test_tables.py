from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest

from oddhours.schemas import BIGINT, DATE, build_schema
from oddhours.sources import files
from oddhours.sources.scratch import new_scratch_path
from oddhours.sources.table import Table, store
from tests.support import Stopped

SCHEMA = build_schema(id=BIGINT, date=DATE)
FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


def rows(spark, *records):
    return spark.createDataFrame(list(records), SCHEMA)


def ids(table: Table, dates=None) -> list[int]:
    return sorted(row.id for row in table.read(dates).collect())


@pytest.fixture
def table(spark, folder) -> Table:
    return store(
        rows(spark, (1, FIRST), (2, SECOND), (3, None)), folder, dated_by="date"
    )


def test_read_prunes_partitions_by_date(table):
    assert (ids(table, [FIRST]), ids(table, [None]), table.dates()) == (
        [1],
        [3],
        {FIRST, SECOND, None},
    )
    assert all("date=2026-03-01" in path for path in table.read([FIRST]).inputFiles())


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(spark, table):
    original_df = table.read()
    unaffected_files = table.read([SECOND]).inputFiles()
    table.merge(rows(spark, (1, None)), replacing=rows(spark, (1, None)).select("id"))
    assert (ids(table, [None]), table.dates()) == ([1, 3], {SECOND, None})
    assert table.read([SECOND]).inputFiles() == unaffected_files
    assert original_df.filter("id = 1").first().date == FIRST
    assert len(table.superseded()) == 2 and not set(table.superseded()) & set(
        table.folders()
    )


def test_interrupted_write_leaves_table_unchanged(spark, table, stop_before):
    stop_before("store")
    with pytest.raises(Stopped):
        table.replace(rows(spark, (4, FIRST)), batch_id=1)
    assert (ids(table), table.mark("batch_id")) == ([1, 2, 3], None)
    table.append(rows(spark, (5, FIRST)), batch_id=2)
    table.append_new(rows(spark, (5, FIRST), (6, FIRST)), ["id"])
    assert (ids(Table.open(spark, table.path)), table.mark("batch_id")) == (
        [1, 2, 3, 5, 6],
        2,
    )


def test_compaction_preserves_rows_and_metadata_and_skips_unfragmented_partitions(
    spark, table
):
    for batch_id in range(4, 8):
        table.append(rows(spark, (batch_id, FIRST)), batch_id=batch_id)
    unfragmented_fingerprint = table.fingerprint([SECOND, None])
    table.compact()
    assert (ids(table), table.mark("batch_id")) == (list(range(1, 8)), 7)
    assert (
        len(table.folders([FIRST])) == 1
        and table.fingerprint([SECOND, None]) == unfragmented_fingerprint
    )


def test_write_fails_on_concurrent_commit(spark, table, monkeypatch):
    original_write_text = files.write_text

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.append(rows(spark, (4, FIRST)))
        original_write_text(*args)

    monkeypatch.setattr(files, "write_text", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows(spark, (5, FIRST)))
    assert ids(table) == [1, 2, 3, 4]


def test_opening_a_missing_table_fails(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, folder)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"}), "x"
    ).startswith("hdfs:/shared/oddhours/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
