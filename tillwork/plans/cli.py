"""Command-line interface to list, describe and run jobs, and to show or export their output."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwork.plans.catalog import find_job, jobs, live_tables
from tillwork.plans.options import get_option_types, parse_options
from tillwork.plans.runner import run_named_report
from tillwork.scope import Period, Scope
from tillwork.session import build_session
from tillwork.sources.databases import load_database_tables
from tillwork.sources.tables import Tables

PAYMENT_STATUSES = {"paid": "E", "pending": "P", "unknown": None}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _list(_: argparse.Namespace) -> None:
    for module, module_jobs in groupby(jobs().values(), key=lambda job: job.__module__):
        print(module.removeprefix("tillwork."))
        for job in module_jobs:
            print(f"  {job.__name__:<34}{inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = find_job(arguments.job)
    parameters = inspect.signature(job).parameters
    print(inspect.getdoc(job), end="\n\n")
    if "scope" in parameters:
        print("  --from, --to, --ops, --payment, --sellers, --partners")
    elif "period" in parameters:
        print("  --from, --to")
    if "as_of" in parameters:
        print("  --as-of")
    for name in get_option_types(job):
        option = parameters[name]
        default = (
            "required"
            if option.default is option.empty
            else f"default {option.default}"
        )
        print(f"  --set {name}=<{option.annotation}>  ({default})")


def _run(arguments: argparse.Namespace) -> None:
    job = find_job(arguments.job)
    payment = arguments.payment and [
        PAYMENT_STATUSES[status] for status in arguments.payment
    ]
    scope = Scope(
        Period(arguments.start, arguments.end),
        arguments.ops,
        payment,
        arguments.sellers,
        arguments.partners,
    )
    spark = _session(arguments)
    options = parse_options(spark, job, dict(arguments.set))
    if "as_of" in inspect.signature(job).parameters:
        options["as_of"] = arguments.as_of
    source = arguments.data or load_database_tables(spark, arguments.database)
    result = run_named_report(
        spark, source, arguments.job, scope, arguments.where, arguments.out, **options
    )
    result.show(arguments.rows)


def _show(arguments: argparse.Namespace) -> None:
    if arguments.table:
        _load_table(arguments).show(arguments.rows)
    else:
        print("\n".join(sorted(Tables(_session(arguments), arguments.folder).paths())))


def _export(arguments: argparse.Namespace) -> None:
    _load_table(arguments).write.save(
        arguments.destination, format=arguments.format, header=True
    )


def _load_table(arguments: argparse.Namespace) -> DataFrame:
    spark = _session(arguments)
    if arguments.table in live_tables():
        return live_tables()[arguments.table].read(spark, arguments.folder)
    return Tables(spark, arguments.folder)[arguments.table]


def _session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwork", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="a Spark setting, in place of any recommended one",
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list all jobs").set_defaults(command=_list)

    describe = commands.add_parser("describe", help="explain a job and its options")
    describe.set_defaults(command=_describe)
    describe.add_argument("job")

    run = commands.add_parser("run", help="run a job and publish its rows")
    run.set_defaults(command=_run)
    run.add_argument("job")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder that holds the tables")
    source.add_argument("--database", help="catalog database that holds the tables")
    run.add_argument("--out", required=True, help="folder to publish to")
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="business date; default today",
    )
    run.add_argument(
        "--from", dest="start", type=date.fromisoformat, help="first day of the period"
    )
    run.add_argument(
        "--to", dest="end", type=date.fromisoformat, help="last day of the period"
    )
    run.add_argument("--ops", nargs="+", type=int, help="operation codes")
    run.add_argument("--payment", nargs="+", choices=PAYMENT_STATUSES)
    run.add_argument("--sellers", nargs="+", type=int, help="seller codes")
    run.add_argument("--partners", nargs="+", type=int, help="customer or supplier ids")
    run.add_argument("--where", help="SQL condition on the result's columns")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="a job's option",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")

    show = commands.add_parser(
        "show", help="list a folder's tables, or print the first rows of one"
    )
    show.set_defaults(command=_show)
    show.add_argument("folder")
    show.add_argument("table", nargs="?")
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")

    export = commands.add_parser(
        "export", help="copy a table to a new folder in another format"
    )
    export.set_defaults(command=_export)
    export.add_argument("folder")
    export.add_argument("table")
    export.add_argument("destination")
    export.add_argument(
        "--format", choices=("csv", "json", "orc", "parquet"), default="csv"
    )
    return parser
