"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyhouse.jobs import Job, discover_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import clear_scratch

_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    tuple[int, int] | None: {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    float: {"type": float},
    Decimal: {"type": Decimal},
    str: {},
    str | None: {},
    tuple[str, ...]: {"nargs": "+"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}

_HELP = {
    "as_of": "the run time; default: now",
    "target_dir": "the database to publish in; default: a trial run that keeps nothing",
    "strict": "fail and write nothing if any row is bad, instead of quarantining it",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a report or a job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "source_dir",
        nargs="+",
        help="extracts or databases; the first that has a table is read",
    )
    subparser.add_argument(
        "--output", help="a new folder for the result; default: print some rows"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=datetime.now() if parameter.name == "as_of" else parameter.default,
            help=_HELP.get(parameter.name, "default: %(default)s"),
            **_OPTIONS_BY_TYPE[parameter.annotation],
        )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write or print its result."""
    param_names = list(inspect.signature(args.job).parameters)[1:]
    result = args.job(spark, **{name: getattr(args, name) for name in param_names})
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, then clean up scratch files."""
    args = build_parser().parse_args(argv)
    with build_session(f"tallyhouse {args.command}") as spark:
        try:
            run(spark, args)
        finally:
            clear_scratch()
