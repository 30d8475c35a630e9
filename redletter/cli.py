"""Command-line interface with one subcommand per job and one for running queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from redletter.jobs import etl, full_refresh, ingest, load, side_tables
from redletter.jobs.append import IncrementalCalendar
from redletter.jobs.corrections import CorrectedCalendar
from redletter.jobs.updates import IncrementalWarehouse
from redletter.model import SUMMARY_TABLE
from redletter.plans import reports
from redletter.queries.index import all_queries
from redletter.session import open_session
from redletter.sources.lake import Lake
from redletter.sources.tables import read_parquet
from redletter.sources.warehouse import Warehouse
from redletter.streaming.cleaning import LiveCalendar
from redletter.streaming.corrections import CorrectionStream, FeedMonitor
from redletter.streaming.landing import FileLanding

log = logging.getLogger(__name__)

_STREAMS = {
    "landing": FileLanding,
    "cleaning": LiveCalendar,
    "corrections": CorrectionStream,
    "feed-quality": FeedMonitor,
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("redletter").setLevel(logging.INFO)
    try:
        options.action(options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _ingest(options: Namespace) -> None:
    """Land a source in the raw zone and publish it."""
    ingest.run(open_session(), options.source, _lake(options), options.format)


def _etl(options: Namespace) -> None:
    """Clean and summarise the raw zone into the processed zone and publish it."""
    etl.run(open_session(), _lake(options), options.raw)


def _warehouse(options: Namespace) -> None:
    """Load the processed zone into the warehouse, validate and publish it, and show the reports."""
    load.run(open_session(), _lake(options))
    _show_reports(options)


def _run(options: Namespace) -> None:
    """Run ingest, etl and warehouse in order, stopping at the first failure."""
    full_refresh.run(open_session(), options.source, _lake(options), options.format)
    _show_reports(options)


def _sql(options: Namespace) -> None:
    """Run SQL against the published tables, including incremental and streaming tables."""
    _write_or_show(
        Warehouse.open(open_session(), _lake(options)).sql(options.text), options.output
    )


def _append(options: Namespace) -> None:
    """Append new entries from newly delivered files to the cleaned table."""
    table = IncrementalCalendar(open_session(), _lake(options))
    _bootstrap_table(table, options)
    table.load(_table(options.source))
    table.publish()


def _correct(options: Namespace) -> None:
    """Merge a corrections feed into the stored calendar and refresh its summary."""
    table = CorrectedCalendar(open_session(), _lake(options))
    _bootstrap_table(table, options)
    table.apply(_table(options.source))
    table.publish()


def _update(options: Namespace) -> None:
    """Merge new files and corrections into the warehouse tables and show the reports."""
    job = IncrementalWarehouse(open_session(), _lake(options))
    _bootstrap_table(job, options)
    job.load(
        *[_table(path) if path else None for path in (options.files, options.feed)]
    )
    all_reports = reports.build_all_reports(
        job.warehouse.table(SUMMARY_TABLE), "holiday_count"
    )
    reports.print_reports(all_reports)


def _quarantine(options: Namespace) -> None:
    """Write the raw calendar rows rejected during cleaning, with their rejection reasons."""
    side_tables.write_rejected_rows(_table(options.source), _lake(options))


def _history(options: Namespace) -> None:
    """Write the version history of each entry from a raw calendar and all its corrections."""
    side_tables.write_history(
        _table(options.source), _table(options.feed), _lake(options)
    )


def _as_of(options: Namespace) -> None:
    """Read a point-in-time snapshot of the calendar from the history table."""
    _write_or_show(
        side_tables.recall(open_session(), _lake(options), options.moment),
        options.output,
    )


def _date_dimension(options: Namespace) -> None:
    """Add a contiguous date dimension covering a raw calendar to the warehouse."""
    side_tables.write_date_dimension(_table(options.source), _lake(options))


def _stream(options: Namespace) -> None:
    """Start or resume a streaming job."""
    job = _STREAMS[options.job](open_session(), _lake(options))
    if options.start and not isinstance(job, CorrectionStream):
        raise ValueError("only the stream of corrections takes --start")
    _bootstrap_table(job, options)
    job.follow(options.source, options.interval).awaitTermination()


def _query(options: Namespace) -> None:
    """Run a query on a directory of tables."""
    _write_or_show(
        all_queries()[options.name](open_session(), options.data), options.output
    )


def _list_queries(_: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")


def _lake(options: Namespace) -> Lake:
    return Lake(options.root, options.store, options.database)


def _table(path: str) -> DataFrame:
    return read_parquet(open_session(), path, "table")


def _bootstrap_table(
    table: (
        IncrementalCalendar
        | CorrectedCalendar
        | CorrectionStream
        | IncrementalWarehouse
    ),
    options: Namespace,
) -> None:
    if options.start:
        table.start_from(_table(options.start))


def _show_reports(options: Namespace) -> None:
    reports.print_reports(load.read_stored_reports(open_session(), _lake(options)))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    lake_args, source_args, format_args, start_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument(
        "--root", required=True, help="folder or URI that holds the zones"
    )
    lake_args.add_argument(
        "--store", help="folder or URI to publish to (default: the root itself)"
    )
    lake_args.add_argument(
        "--database", default=Lake.database, help="catalog database of the warehouse"
    )
    source_args.add_argument("--source", required=True, help="file or folder to read")
    format_args.add_argument(
        "--format", choices=ingest.SOURCE_READERS, default="parquet"
    )
    start_args.add_argument(
        "--start", help="raw calendar to begin from, if the table is new"
    )
    output_args.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )

    parser = ArgumentParser(prog="redletter")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, source_args, format_args, lake_args)
    add_command("ingest", _ingest, source_args, format_args, lake_args)
    add_command("etl", _etl, lake_args).add_argument(
        "--raw", help="Parquet table to use as the raw zone"
    )
    add_command("warehouse", _warehouse, lake_args)
    add_command("sql", _sql, lake_args, output_args).add_argument("text")
    add_command("append", _append, source_args, start_args, lake_args)
    add_command("correct", _correct, source_args, start_args, lake_args)
    update_parser = add_command("update", _update, start_args, lake_args)
    update_parser.add_argument("--files", help="table of delivered files")
    update_parser.add_argument("--feed", help="table of corrections")
    add_command("quarantine", _quarantine, source_args, lake_args)
    history_parser = add_command("history", _history, source_args, lake_args)
    history_parser.add_argument("--feed", required=True, help="table of corrections")
    as_of_parser = add_command("as-of", _as_of, lake_args, output_args)
    as_of_parser.add_argument(
        "--moment", required=True, help="such as '2025-07-01 12:00:00'"
    )
    add_command("date-dimension", _date_dimension, source_args, lake_args)
    stream_parser = add_command("stream", _stream, source_args, start_args, lake_args)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute' (default: stop when caught up)"
    )
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet files"
    )
    add_command("list", _list_queries)
    return parser
