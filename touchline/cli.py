"""Command-line interface. Exits with 0 on success, 1 on failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from touchline.catalog import Query, find_queries, get_query_summary
from touchline.clock import Clock, as_utc, parse_date
from touchline.errors import summarize
from touchline.jobs.export import WRITERS
from touchline.jobs.reports import DAILY_VOLUME, REPORTS
from touchline.jobs.runner import run_report
from touchline.session import build_session
from touchline.sources.database import database_source, extract_snapshot
from touchline.sources.database_layout import changed_layout
from touchline.sources.incremental import refresh
from touchline.storage.publishing import publishing
from touchline.storage.scratch import cleaning_up
from touchline.streaming.runs import TriggerConfig

log = logging.getLogger("touchline")

_DATA_HELP = "folder of source tables, such as a snapshot"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"touchline {options.command}")
        with cleaning_up(spark):
            options.action(spark, options)
    except Exception as error:
        log.error("%s", summarize(error), exc_info=options.traceback)
        return 1
    return 0


def _report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_report(
        spark,
        options.data,
        options.output,
        name=options.name,
        report_date=options.date,
        prefix=options.prefix,
        now=options.now,
        file_format=options.format,
    )


def _extract_command(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot_date = options.date or Clock.at().now.date()
    snapshot = extract_snapshot(
        spark, options.output, snapshot_date, **_get_database_options(options)
    )
    log.info("the snapshot %s is complete", snapshot.folder)


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> None:
    source = database_source(spark, **_get_database_options(options))
    cutoff = Clock.at(options.now).now
    overlap = timedelta(days=options.overlap_days)
    summary_df = refresh(spark, source, options.output, cutoff, overlap)
    for counts in summary_df.select(
        "table_name", "fetched_rows", "stored_rows"
    ).collect():
        log.info("%s: %d rows fetched, %d stored", *counts)


def _get_database_options(options: argparse.Namespace) -> dict[str, object]:
    column_overrides = dict(override.partition("=")[::2] for override in options.column)
    return {
        "readers_per_table": options.readers,
        "layout": changed_layout(column_overrides),
    }


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query and write its result, unless it is a job that writes its own output tables."""
    arguments = {**vars(options), "output_dir": options.output}
    parameters = _get_query_parameters(options.query)
    if "clock" in parameters:
        arguments["clock"] = Clock.at(options.now, options.date)
    if "pace" in parameters:
        arguments["pace"] = TriggerConfig(options.files_per_batch, options.interval)
    result_df = options.query(
        spark, options.data, **{name: arguments[name] for name in parameters}
    )
    if "output_dir" not in parameters:
        with publishing(spark, f"{options.output}/{options.name}") as staging_path:
            WRITERS[options.format](result_df, staging_path)
    log.info("%s is done; see %s", options.name, options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("touchline", description=__doc__)
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure happened"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    report_parser = commands.add_parser(
        "report", help="export a report and log the run"
    )
    report_parser.set_defaults(action=_report_command)
    name_help = f"{', '.join(REPORTS)} or the path of a .sql file"
    report_parser.add_argument(
        "name", nargs="?", default=DAILY_VOLUME.name, help=name_help
    )
    report_parser.add_argument("--data", required=True, help=_DATA_HELP)
    report_parser.add_argument(
        "--output", required=True, help="folder for the export and the run log"
    )
    report_parser.add_argument(
        "--prefix", help="start of the export's name; by default the report's"
    )
    report_parser.add_argument("--format", choices=WRITERS, default="csv")
    _add_clock_arguments(report_parser)

    extract_parser = commands.add_parser(
        "extract", help="copy the databases into a dated snapshot"
    )
    extract_parser.set_defaults(action=_extract_command)
    extract_parser.add_argument(
        "--output", required=True, help="folder that holds the snapshots"
    )
    extract_parser.add_argument(
        "--date", type=parse_date, help="the snapshot's date; by default today"
    )
    _add_database_arguments(extract_parser)

    refresh_parser = commands.add_parser(
        "refresh", help="fetch only recent mail and registrations"
    )
    refresh_parser.set_defaults(action=_refresh_command)
    refresh_parser.add_argument(
        "--output", required=True, help="folder that holds the two copies"
    )
    refresh_parser.add_argument(
        "--now", type=_parse_time, help="the cutoff in UTC; by default the present"
    )
    refresh_parser.add_argument(
        "--overlap-days", type=int, default=30, help="how late a row may come"
    )
    _add_database_arguments(refresh_parser)

    run_parser = commands.add_parser("run", help="run any query, job or stream by name")
    queries = run_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in find_queries().items():
        query_parser = queries.add_parser(
            name, help=get_query_summary(query), description=inspect.getdoc(query)
        )
        query_parser.set_defaults(action=_run_command, query=query)
        _add_query_arguments(query_parser, query)
    return parser


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--readers", type=int, default=8, help="connections for each table"
    )
    parser.add_argument(
        "--column",
        action="append",
        default=[],
        metavar="TABLE.COLUMN=NAME",
        help="the database's name for a column; without a name the column is left null",
    )


def _add_clock_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--date", help="report date, YYYY-MM-DD; by default yesterday")
    parser.add_argument(
        "--now", type=_parse_time, help="current time in UTC, to repeat a run"
    )


def _add_query_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    """Expose each query parameter as a command-line option of the same name."""
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument("--output", required=True, help="folder for the result")
    parameters = _get_query_parameters(query)
    if not parameters.pop("output_dir", None):
        parser.add_argument("--format", choices=WRITERS, default="parquet")
    if parameters.pop("clock", None):
        _add_clock_arguments(parser)
    if parameters.pop("pace", None):
        parser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every such time span"
        )
    for name, parameter in parameters.items():
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            arg_type = get_args(arg_type)[0]
        is_collection = get_origin(arg_type) is Collection
        arg_type = get_args(arg_type)[0] if is_collection else arg_type
        # The caller must always specify which seasons or leagues a report covers.
        required = is_collection or parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: parse_date, datetime: _parse_time}.get(arg_type, arg_type),
            nargs="+" if is_collection else None,
            required=required,
            default=parameter.default,
            help=None if required else "by default %(default)s",
        )


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return the query's parameters after `spark` and `data_dir`."""
    return dict(list(inspect.signature(query, eval_str=True).parameters.items())[2:])


def _parse_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))
