"""Command-line interface: ``python -m hourbook <job> --source <folder> --output <folder> ...``.

Each job's options are derived from its keyword-only parameters. Dates and periods are required and
are validated before Spark starts. The process exits with a non-zero status on any failure.
"""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from hourbook.catalog import JOBS, Job
from hourbook.loading.differences import compare_extracts
from hourbook.loading.months import MonthlyEntries
from hourbook.parameters import DateLike, parse_date
from hourbook.plans.workbook import publish_query
from hourbook.session import build_session
from hourbook.sinks.report import Report
from hourbook.sinks.versions import VersionedDestination
from hourbook.sources.jdbc import Database
from hourbook.sources.tables import open_tables
from hourbook.streaming import Feed

COMPARE_EXTRACTS = "compare_extracts"
DESCRIBE = "describe"
PUBLISH_QUERY = "publish_query"


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"hourbook {args.command}")
    if args.command == DESCRIBE:
        _describe_table(spark, args.destination)
    elif args.command == COMPARE_EXTRACTS:
        compare_extracts(spark, args.older, args.newer, output=args.output).show()
    elif args.command == PUBLISH_QUERY:
        publish_kwargs = {
            name: getattr(args, name) for name in ("output", "name", "slice_by")
        }
        publish_query(spark, args.database, args.query, **publish_kwargs).read().show()
    else:
        _run_job(spark, JOBS[args.command], args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourbook", description="Timesheet analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_location_arguments(job_parser, job)
        for parameter in _get_job_parameters(job).values():
            _add_job_argument(job_parser, parameter)
    describe_parser = subparsers.add_parser(
        DESCRIBE, help="List an output's current and unused folders."
    )
    describe_parser.add_argument(
        "destination", help="the folder of a report or stored table"
    )

    compare_parser = subparsers.add_parser(
        COMPARE_EXTRACTS, help="Store what differs between two extracts."
    )
    for flag in ("--older", "--newer", "--output"):
        compare_parser.add_argument(flag, required=True, metavar="FOLDER")

    query_parser = subparsers.add_parser(
        PUBLISH_QUERY, help=inspect.getdoc(publish_query).splitlines()[0]
    )
    query_parser.add_argument(
        "--database", type=_database, required=True, metavar="FILE"
    )
    query_parser.add_argument(
        "--query", required=True, help="a SELECT in the database's own dialect"
    )
    query_parser.add_argument("--output", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--name", required=True, help="the report's destination under the output"
    )
    query_parser.add_argument(
        "--slice-by", metavar="COLUMN", help="an integer column to read in parts by"
    )
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _add_location_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="a folder of Parquet tables"
    )
    source_group.add_argument(
        "--database",
        dest="source",
        type=_database,
        metavar="FILE",
        help="a JSON file with the JDBC url, and optionally options and slices",
    )
    parser.add_argument(
        "--monthly-entries",
        metavar="FOLDER",
        help="take the entries from the output of load_timesheet_by_month",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        required="output" in _get_job_parameters(job),
        help="the root under which the result is published",
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is Feed:
        parser.add_argument(
            "--inbox", metavar="FOLDER", help="where Parquet files arrive"
        )
        parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        parser.add_argument(
            "--poll-seconds", type=int, help="keep running, and look this often"
        )
    elif parameter.annotation == DateLike:
        parser.add_argument(flag, type=_date, required=True, metavar="YYYY-MM-DD")
    elif parameter.name in ("year", "month"):
        parser.add_argument(flag, type=parameter.annotation, required=True)
    elif parameter.name != "output":
        parser.add_argument(
            flag,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)s",
        )


def _date(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, keeping passwords out of the process list."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    tables = open_tables(spark, args.source)
    if args.monthly_entries:
        tables = tables.using_entries(
            MonthlyEntries(spark, args.monthly_entries).read()
        )
    if "feed" in _get_job_parameters(job):
        args.feed = Feed(args.inbox, args.files_per_batch, args.poll_seconds)

    result_df = job(
        spark,
        tables,
        **{name: getattr(args, name) for name in _get_job_parameters(job)},
    )
    if args.output and "output" not in _get_job_parameters(job):
        result_df = Report(spark, args.output, job.__name__).publish(result_df).read()
    result_df.show()


def _describe_table(spark: SparkSession, path: str) -> None:
    table = VersionedDestination(spark, path)
    if table.version:
        version = table.version
        current = table.current_folders()
        unused = table.unused_folders()
    else:
        root, _, name = path.rstrip("/").rpartition("/")
        report = Report(spark, root or ".", name)
        if not report.version:
            raise FileNotFoundError(f"nothing has been published to {path}")
        version = report.version
        unused = report.superseded_folders()
        current = [report.table_path, report.csv_path]
    print(
        json.dumps({"version": version, "current": current, "unused": unused}, indent=2)
    )
