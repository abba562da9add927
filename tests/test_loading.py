"""Tests for creating the event log and loading CSV lines into it."""

import pytest
from oddhours.jobs.event_log import (
    KeyConstraintError,
    create_event_log,
    event_table,
    merge_corrections,
    prune_by_id_ranges,
)
from oddhours.schemas import CORRECTIONS, CSV_LINES, EVENTS
from oddhours.sources.table import Table
from tests.support import at, make_event, make_df


def make_csv_line(**fields: str) -> str:
    return ",".join(
        ({"log_id": "1", "user_id": "ada"} | fields).get(name, "")
        for name in EVENTS.names
    )


def make_csv_lines_df(
    spark, *lines: str, file_name: str = "a.csv", first_line_id: int = 1
):
    numbered_lines = enumerate(lines, first_line_id)
    return make_df(
        spark,
        [
            {"line_id": n, "file_name": file_name, "line": line}
            for n, line in numbered_lines
        ],
        CSV_LINES,
    )


@pytest.mark.parametrize("fault", [{"log_id": 1}, {"log_id": None}, {"user_id": None}])
def test_create_event_log_rejects_duplicate_or_null_keys(spark, folder, fault):
    with pytest.raises(KeyConstraintError):
        create_event_log(
            make_df(
                spark,
                [make_event(at(), log_id=1), make_event(at(), log_id=2) | fault],
                EVENTS,
            ),
            folder,
        )
    assert not event_table(spark, folder).exists()


def test_create_event_log_does_not_overwrite_existing_log(spark, folder):
    create_event_log(make_df(spark, [make_event(at(), "first")], EVENTS), folder)
    event_log = create_event_log(
        make_df(spark, [make_event(at(), "second")], EVENTS), folder
    )
    assert [row.user_id for row in event_log.read().collect()] == ["first"]


def test_id_range_pruning_stays_selective_with_outlier_id(spark, folder):
    event_log = create_event_log(
        make_df(spark, [make_event(at(), log_id=n) for n in range(1000)], EVENTS),
        folder,
    )
    incoming_ids = spark.createDataFrame([(3,), (998,), (999,), (None,)], "log_id long")
    assert sorted(
        row.log_id for row in prune_by_id_ranges(event_log, incoming_ids).collect()
    ) == [3, 998, 999]
