import pyarrow.parquet as pq
import pytest

from oddhours.cli import main
from oddhours.jobs.event_log import score_table
from oddhours.jobs.publish import export_events
from oddhours.plans.catalog import get_named_queries
from oddhours.plans.common import load_events
from oddhours.schemas import FEED
from oddhours.sources.table import Table
from tests.support import (
    make_arrow_table,
    at,
    make_event,
    run_reference_sql,
    write_inputs,
)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_new_output_dir(spark, sample_dir, folder):
    main(["query", "log_profile", sample_dir, "--output", folder])
    assert spark.read.parquet(folder).first().total_logs > 0


def test_creates_store_merges_feed_and_applies_corrections(spark, tmp_path, folder):
    def get_daily_event_counts() -> dict[int, int]:
        return {
            row.date.day: row.daily_events
            for row in score_table(spark, folder).read().collect()
        }

    initial_events = [make_event(at(0)), make_event(at(1)), make_event(at(1))]
    deletion = {
        "change_id": 1,
        "changed_at": at(5),
        "change_type": "DELETE",
        "log_id": initial_events[1]["log_id"],
    }
    data_dir = write_inputs(
        tmp_path,
        access_logs=initial_events,
        siem_feed=[make_event(at(2))],
        log_corrections=[deletion],
    )
    main(["create", data_dir, folder])
    assert get_daily_event_counts() == {3: 2}
    main(["merge-feed", data_dir, folder])
    main(["score-day", "2026-03-04", folder])
    main(["correct", data_dir, folder])
    assert get_daily_event_counts() == {3: 1, 4: 1}


def test_stream_processes_available_files_in_landing_dir(
    spark, tmp_path, folder, capsys
):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table([make_event(at(0)), make_event(at(2))], FEED),
        tmp_path / "landing" / "first.parquet",
    )
    main(["stream", "activity", str(tmp_path / "landing"), folder])
    main(["show", f"{folder}/daily"])
    assert "2026-03-02" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--data"):
        main(["stream", "scores", str(tmp_path / "landing"), folder])


def test_missing_store_exits_with_error(spark, folder):
    with pytest.raises(SystemExit, match="no table"):
        main(["dashboard", folder])


def test_imported_extract_supports_sorted_reports_and_sql_queries(
    spark, awkward_dir, tmp_path, folder, capsys
):
    event_count = export_events(load_events(spark, awkward_dir), str(tmp_path)).count()
    main(["import-export", str(tmp_path / "log_extract"), folder])
    main(["report", "threat_scores", folder, "--output", str(tmp_path / "scores")])
    scores = pq.read_table(tmp_path / "scores")
    expected = run_reference_sql(awkward_dir, "threat_scores")
    keys = ["user_id", "date"]
    assert (
        scores.select(keys).to_pylist()
        == expected.select(keys).sort_by([(k, "ascending") for k in keys]).to_pylist()
    )

    main(["sql", "SELECT 'n=' || count(*) FROM access_logs", folder])
    assert f"n={event_count}|" in capsys.readouterr().out
    with pytest.raises(ValueError, match="not a query"):
        main(["sql", "DROP VIEW access_logs", folder])
    with pytest.raises(ValueError, match="resource_catalog"):
        main(["report", "staged_exports", folder])
