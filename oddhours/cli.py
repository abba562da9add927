"""Command-line interface. See `python -m oddhours --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddhours import schemas
from oddhours.jobs import (
    csv_load,
    daily_scoring,
    event_log,
    nightly,
    publish,
    rescore,
    retention,
)
from oddhours.jobs.analysis import run_analysis
from oddhours.jobs.archive import archive_evidence
from oddhours.jobs.sql import run_statement
from oddhours.operators.activity import daily_activity
from oddhours.operators.baseline import history_order
from oddhours.operators.scoring import get_critical_users
from oddhours.plans.catalog import get_named_queries, run_on_store
from oddhours.session import create_session_builder
from oddhours.sources.csv_files import read_csv_lines
from oddhours.sources.inputs import read_input
from oddhours.sources.published import is_published, read_published
from oddhours.sources.table import Table
from oddhours.streaming import activity, detections, ingest, scores, status
from oddhours.streaming.replay import (
    run_available_now,
    monitor_query,
    read_landing_folder,
)

# Streaming jobs that consume the feed, each with the static input tables it requires.
STREAMS = {
    "ingest": (ingest.ingest_feed, ()),
    "activity": (activity.record_closed_days, ()),
    "scores": (scores.score_closed_days, ("access_logs",)),
    "alerts": (scores.raise_alerts, ("access_logs",)),
    "status": (status.track_user_status, ("access_logs",)),
    "locations": (detections.detect_location_changes, ()),
    "logins": (detections.warn_of_failed_logins, ()),
    "watch": (detections.report_watched_access, ("watch_cases", "resource_catalog")),
}


def _get_spark() -> SparkSession:
    return create_session_builder().getOrCreate()


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise SystemExit(f"no table at {table.path}")
    return table


def _open_event_log(options: argparse.Namespace) -> Table:
    return _require_table(event_log.event_table(_get_spark(), options.store))


def _scores(options: argparse.Namespace) -> Table:
    return _require_table(event_log.score_table(_get_spark(), options.store))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if df.columns == schemas.SCORES.names and "statement" not in options:
        df = df.orderBy("user_id", *history_order())
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(
        get_named_queries()[options.name](_get_spark(), options.data), options
    )


def _cmd_report(options: argparse.Namespace) -> None:
    """Run a named query on a store's log."""
    _write_or_show(
        run_on_store(
            _open_event_log(options).spark, options.store, options.name, options.data
        ),
        options,
    )


def _cmd_sql(options: argparse.Namespace) -> None:
    """Answer a SQL query over a store's access_logs, user_daily_activity and threat_scores."""
    _write_or_show(
        run_statement(_open_event_log(options).spark, options.store, options.statement),
        options,
    )


def _cmd_show(options: argparse.Namespace) -> None:
    """Read a table that a job has stored or published."""
    spark, path = _get_spark(), options.table
    _write_or_show(
        (
            read_published(spark, path)
            if is_published(spark, path)
            else Table.open(spark, path).read()
        ),
        options,
    )


def _cmd_status(options: argparse.Namespace) -> None:
    """Show every user's latest score from the store of the status stream."""
    _require_table(status.status_table(_get_spark(), options.store))
    _write_or_show(status.user_status(_get_spark(), options.store), options)


def _cmd_compact(options: argparse.Namespace) -> None:
    """Merge a table's small files, and list the folders that it no longer needs."""
    table = Table.open(_get_spark(), options.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def _cmd_analyse(options: argparse.Namespace) -> None:
    """Load CSV logs, score them, verify the scores and export them."""
    run_analysis(read_csv_lines(_get_spark(), options.csv), options.store)
    read_published(_get_spark(), f"{options.store}/reports/verdicts").show()
    print(f"Score extract: {options.store}/score_extract")


def _cmd_import_export(options: argparse.Namespace) -> None:
    """Import an ordinary CSV export, with quoted line breaks and fractional seconds; show the quarantine."""
    _write_or_show(
        csv_load.import_export(_get_spark(), options.csv, options.store).read(), options
    )


def _cmd_import(options: argparse.Namespace) -> None:
    """Import CSV files strictly, each whole or not at all."""
    _write_or_show(
        csv_load.import_whole_files(
            read_csv_lines(_get_spark(), options.csv), options.store
        ),
        options,
    )


def _cmd_create(options: argparse.Namespace) -> None:
    """Create a store's log from the input tables if it has none, and score all of it."""
    event_log.create_event_log(
        read_input(_get_spark(), options.data, "access_logs"), options.store
    )
    _cmd_score_all(options)


def _cmd_score_all(options: argparse.Namespace) -> None:
    """Recompute a store's daily rows and scores from its whole log."""
    rescore.store_scores(_open_event_log(options).read(), options.store)


def _cmd_score_day(options: argparse.Namespace) -> None:
    """Score one date of a store's log. If the store has no daily rows yet, earlier events make the history."""
    log_table = _open_event_log(options)
    history = daily_scoring.DailyHistoryStore(_get_spark(), options.store)
    if not history.daily.exists():
        history.start(
            daily_activity(
                log_table.read(
                    day for day in log_table.dates() if day and day < options.date
                )
            )
        )
    score_table = daily_scoring.score_date(
        log_table.read([options.date]), options.date, options.store
    )
    _write_or_show(score_table.read([options.date]), options)


def _cmd_merge_feed(options: argparse.Namespace) -> None:
    """Add the feed to a store's log and daily table."""
    _write_or_show(
        event_log.merge_feed(
            read_input(_get_spark(), options.data, "siem_feed"), options.store
        ),
        options,
    )


def _cmd_correct(options: argparse.Namespace) -> None:
    """Apply the journal of corrections to a store's scores and log."""
    corrections = read_input(_get_spark(), options.data, "log_corrections")
    score_changes = rescore.repair_scores(
        _open_event_log(options).read(), corrections, options.store
    )
    event_log.merge_corrections(corrections, options.store)
    _write_or_show(score_changes, options)


def _cmd_backlog(options: argparse.Namespace) -> None:
    """Add the feed's events for days that are scored already to a store's log and scores."""
    _write_or_show(
        rescore.absorb_late_events(
            read_input(_get_spark(), options.data, "siem_feed"), options.store
        ),
        options,
    )


def _cmd_nightly(options: argparse.Namespace) -> None:
    """Bring a store's log, scores, alerts and extract up to date from the feed and the corrections."""
    feed, corrections = (
        read_input(_get_spark(), options.data, name)
        for name in ("siem_feed", "log_corrections")
    )
    _write_or_show(nightly.refresh(options.store, feed, corrections).read(), options)


def _cmd_retain(options: argparse.Namespace) -> None:
    """Copy a store's log to a new store, with daily summaries in place of expired events."""
    watch_cases = read_input(_get_spark(), options.data, "watch_cases")
    retention.purge_expired(options.store, options.target, watch_cases, options.days)
    _write_or_show(retention.retention_report(_get_spark(), options.target), options)


def _cmd_incidents(options: argparse.Namespace) -> None:
    """Publish the incidents in a store's log, with the findings behind them."""
    catalog, sites = (
        read_input(_get_spark(), options.data, name)
        for name in ("resource_catalog", "site_locations")
    )
    _write_or_show(
        publish.publish_incidents(
            _open_event_log(options).read(), catalog, sites, options.store
        ),
        options,
    )


def _cmd_dashboard(options: argparse.Namespace) -> None:
    """Export a store's log and scores as CSV, and rebuild the dashboard datasets from them."""
    log_extract = publish.export_events(_open_event_log(options).read(), options.store)
    score_extract = publish.export_scores(_scores(options).read(), options.store)
    _write_or_show(
        publish.refresh_dashboard(log_extract, score_extract, options.store), options
    )


def _cmd_archive(options: argparse.Namespace) -> None:
    """Preserve the events of a store's CRITICAL users, or check an archive that exists."""
    flagged_users = get_critical_users(_scores(options).read())
    events = _open_event_log(options).read()
    _write_or_show(archive_evidence(events, flagged_users, options.archive), options)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder. A store can hold only one stream."""
    if options.job == "csv":
        writer = ingest.ingest_csv_files(_get_spark(), options.landing, options.store)
    else:
        job, table_names = STREAMS[options.job]
        if table_names and not options.data:
            raise SystemExit(
                f"the {options.job} job needs --data, a folder with {' and '.join(table_names)}"
            )
        static_dfs = [
            read_input(_get_spark(), options.data, name) for name in table_names
        ]
        writer = job(
            read_landing_folder(_get_spark(), options.landing, schemas.FEED),
            *static_dfs,
            options.store,
        )
    if options.every:
        monitor_query(writer.trigger(processingTime=options.every).start())
    else:
        run_available_now(writer)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": get_named_queries(),
            "metavar": "name",
            "help": "a name shown by `list`",
        },
        "data": {"help": "folder of input tables"},
        "store": {"help": "folder in which the job keeps its tables"},
        "table": {"help": "a table's folder, such as STORE/scores"},
        "csv": {"help": "a CSV file, or a folder or glob of them"},
        "date": {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
        "statement": {"help": "the text of a SQL query"},
        "target": {"help": "folder of the new store"},
        "--days": {
            "type": int,
            "default": 30,
            "help": "days for which raw events are kept",
        },
        "archive": {"help": "folder of the archive"},
        "job": {"choices": [*STREAMS, "csv"]},
        "landing": {
            "help": "folder in which Parquet files of the feed, or CSV logs, arrive"
        },
        "--data": {"help": "folder of input tables, for jobs that need one"},
        "--every": {
            "help": "keep running at this interval, such as '1 minute'; by default catch up and stop"
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "--rows": {"type": int, "default": 20, "help": "rows to show"},
    }
    commands = {
        "list": (_cmd_list, ""),
        "query": (_cmd_query, "name data --output --rows"),
        "report": (_cmd_report, "name store --data --output --rows"),
        "sql": (_cmd_sql, "statement store --output --rows"),
        "show": (_cmd_show, "table --output --rows"),
        "compact": (_cmd_compact, "table"),
        "analyse": (_cmd_analyse, "csv store"),
        "import": (_cmd_import, "csv store --output --rows"),
        "import-export": (_cmd_import_export, "csv store --output --rows"),
        "create": (_cmd_create, "data store"),
        "score-all": (_cmd_score_all, "store"),
        "score-day": (_cmd_score_day, "date store --output --rows"),
        "merge-feed": (_cmd_merge_feed, "data store --output --rows"),
        "correct": (_cmd_correct, "data store --output --rows"),
        "backlog": (_cmd_backlog, "data store --output --rows"),
        "nightly": (_cmd_nightly, "data store --output --rows"),
        "retain": (_cmd_retain, "data store target --days --output --rows"),
        "incidents": (_cmd_incidents, "data store --output --rows"),
        "status": (_cmd_status, "store --output --rows"),
        "dashboard": (_cmd_dashboard, "store --output --rows"),
        "archive": (_cmd_archive, "store archive --output --rows"),
        "stream": (_cmd_stream, "job landing store --data --every"),
    }
    parser = argparse.ArgumentParser(
        prog="oddhours", description="Behavioural threat scoring for access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)
