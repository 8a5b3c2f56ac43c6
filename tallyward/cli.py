"""Run a billing or receivables job. Each job parameter is exposed as a command-line option."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyward.jobs import Job, get_jobs, get_year_end_jobs
from tallyward.plans.expectations import DataTestFailure
from tallyward.session import open_session
from tallyward.sources import Sources

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if a data test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)

    spark = open_session()
    source = Sources.from_catalog(spark, args.source) if args.catalog else args.source
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    try:
        _output_result(args.job(spark, source, **job_kwargs), args)
    except DataTestFailure as exc:
        _output_result(exc.report, args)
        log.error("data tests failed: %s", exc)
        return 1
    return 0


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.save(args.save, format=args.format, header=True, escape='"')
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_subcommands(subparsers, get_jobs())
    year_end_parser = subparsers.add_parser(
        "year_end", help="Run a job with the dates of the year-end close."
    )
    _add_subcommands(
        year_end_parser.add_subparsers(required=True, metavar="job"),
        get_year_end_jobs(),
    )
    return parser


def _add_subcommands(subparsers, jobs_by_name: Mapping[str, Job]) -> None:
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job).replace("``", "")
        parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parser.set_defaults(job=job, catalog=False)
        parser.add_argument("source", help="the folder of the source tables")
        if job.__annotations__["source"] is not str:
            parser.add_argument(
                "--catalog",
                action="store_true",
                help="the source is a catalog database",
            )
        for parameter in _get_job_parameters(job):
            _add_option(parser, parameter)
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder instead",
        )
        parser.add_argument(
            "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "strict":
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=True,
            help="fail if a test fails",
        )
        return
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=date.fromisoformat if param_type is date else param_type,
        required=required,
        default=parameter.default,
        metavar="YYYY-MM-DD" if param_type is date else None,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding ``spark`` and ``source``."""
    return list(inspect.signature(job).parameters.values())[2:]
