"""The options of each command."""

import argparse
import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from gradeflow.cli import commands
from gradeflow.plans.load import FEED_FORMATS
from gradeflow.queries.catalog import QUERIES
from gradeflow.schemas import DEFAULT_STUDENT
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.exports import FORMATS
from gradeflow.sources.feed import FILE_ORDERS

Command = Callable[[SparkSession, argparse.Namespace], None]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; its result names the one to run as ``command``."""
    parser = argparse.ArgumentParser(
        prog="gradeflow", description="Grade analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *groups: Callable) -> argparse.ArgumentParser:
        name = command.__name__.removesuffix("_command")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in groups:
            add_options(subparser)
        return subparser

    init = add(commands.init_command, _store_options)
    init.add_argument(
        "--adopt", help="a folder of <table>.parquet to start from without copying"
    )

    add(commands.load_command, _store_options, _input_options, _name_options)

    add(commands.stream_command, _store_options, _input_options, _stream_options)

    settle = add(commands.settle_command, _store_options)
    settle.add_argument(
        "--before", type=int, help="all lower arrival numbers have been read"
    )

    watch = add(
        commands.watch_command, _store_options, _stream_options, _scheme_options
    )
    jobs = [
        "items",
        "grades",
        "retractions",
        "report",
        "health",
        "bundles",
        "conflicts",
    ]
    watch.add_argument("job", choices=jobs)
    watch.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    watch.add_argument(
        "--overrides", help="the corrections, for items, report and conflicts"
    )
    watch.add_argument("--weights", help="the weights CSV, for items")

    show = add(commands.show_command, _store_options, _display_options)
    show.add_argument("table", nargs="?")

    report = add(
        commands.report_command, _store_options, _scheme_options, _display_options
    )
    report.add_argument(
        "--student", type=int, help="show this student only and store nothing"
    )

    place = (_export_options, _backstage_options)
    export = add(commands.export_command, _store_options, _scheme_options, *place)
    export.add_argument("--formats", nargs="+", choices=FORMATS, default=["csv"])
    export.add_argument(
        "--by-course", action="store_true", help="write one folder per course"
    )
    export.add_argument(
        "--seal", action="store_true", help="read the files back before publishing"
    )

    add(commands.verify_command, *place)

    add(commands.rollback_command, *place)

    workbook = add(commands.workbook_command, _store_options, _scheme_options)
    workbook.add_argument("--student", type=int, default=DEFAULT_STUDENT)
    workbook.add_argument("--to", required=True, help="the .xlsx file to create")

    diagnosis = add(
        commands.diagnose_command, _store_options, _scheme_options, _model_options
    )
    diagnosis.add_argument(
        "--student", type=int, default=DEFAULT_STUDENT, help="whose diagnosis to print"
    )

    stages = (
        _input_options,
        _name_options,
        _scheme_options,
        _export_options,
        _model_options,
    )
    add(commands.run_command, _store_options, *stages)

    add(commands.cluster_command, _store_options)

    add(commands.compact_command, _store_options)

    erase = add(commands.erase_command, _store_options)
    erase.add_argument(
        "--students", required=True, help="a CSV with the column id_aluno"
    )
    erase.add_argument(
        "--receipt", help="a new folder to write the receipt to, as Parquet"
    )

    query = add(commands.query_command, _display_options)
    query.add_argument(
        "query", choices=sorted(QUERIES), metavar="QUERY", help="%(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="a store or a folder of <table>.parquet"
    )
    query.add_argument("--to", help="a new folder to write the result to, as Parquet")
    return parser


def _store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the folder of the store")


def _input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="a file or folder of feed documents"
    )
    parser.add_argument("--feed-format", choices=FEED_FORMATS, default="documents")
    parser.add_argument(
        "--feed-order",
        choices=FILE_ORDERS,
        default="path",
        help="what makes a document the newer",
    )
    parser.add_argument("--weights", help="the weights CSV")
    parser.add_argument("--overrides", help="the CSV of manual corrections")
    parser.add_argument(
        "--student",
        type=int,
        default=DEFAULT_STUDENT,
        help="for files that name no student",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps the progress"
    )
    parser.add_argument(
        "--interval", help='keep running and look every, say, "1 minute"'
    )
    parser.add_argument("--max-files", type=int, help="the most files in one batch")


def _name_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--name", help="a load of this name is applied only once")


def _scheme_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--scheme",
        type=_scheme_file,
        default=DEFAULT_SCHEME,
        help="a JSON file of grading rules",
    )


def _display_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--to", required=True, help="the folder of the export")


def _backstage_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--backstage", help="where new and old editions lie; beside it by default"
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dry-run", action="store_true", help="ask no model, only rehearse"
    )
    parser.add_argument("--concurrency", type=int, help="the most model calls at once")
    parser.add_argument(
        "--calls-per-second", type=float, help="the most that all tasks start"
    )
    parser.add_argument(
        "--burst", type=int, default=1, help="how many may start after a lull"
    )
    parser.add_argument(
        "--instalments", type=int, default=1, help="save at least this often"
    )
    parser.add_argument(
        "--quota", type=int, help="the most students of this run, neediest first"
    )
    parser.add_argument(
        "--give-up-after", type=int, help="stop when so many prompts fail in a row"
    )
    parser.add_argument(
        "--prompt", type=_text_file, help="a file with the prompt template"
    )


def _text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _scheme_file(path: str) -> GradingScheme:
    try:
        return GradingScheme(**json.loads(_text_file(path)))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value
