"""Command-line interface for running jobs. Options are generated from each job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from campaign_lift.catalog import JOBS, Job
from campaign_lift.periods import Periods
from campaign_lift.session import build_session

FORMATS = ("parquet", "csv", "json", "orc")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Parse the arguments, run the job, and print or export its result."""
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, export_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "export", "format", "show")
    )
    result_df = jobs[job_name](spark or build_session(), **options)
    if export_path:
        result_df.write.format(file_format).option("header", True).save(export_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="campaign-lift", description="Run a Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet for each input"
        )
        subparser.add_argument(
            "--export", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default=FORMATS[0],
            help="the format of the export",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print without --export",
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    custom_options = {
        "output_dir": (str, "the folder for the job's stored tables"),
        "periods": (
            _periods,
            "a campaign month such as 2024-01, or the four bounds, separated by commas",
        ),
        "columns": (
            _parse_mapping,
            "the input's own column names, such as amount=total,order_ts=created_at",
        ),
        "budget": (float, "the most that the discounts are expected to cost"),
        "by": (_parse_list, "extra grouping columns, separated by commas"),
    }
    converters = {int: int, float: float, datetime: datetime.fromisoformat}
    for name, parameter in inspect.signature(job).parameters.items():
        converter, help_text = custom_options.get(
            name,
            (converters.get(type(parameter.default)), f"default: {parameter.default}"),
        )
        if converter:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                default=parameter.default,
                help=help_text,
            )


def _periods(text: str) -> Periods:
    try:
        if "," in text:
            return Periods(*map(datetime.fromisoformat, _parse_list(text)))
        return Periods.for_month(*map(int, text.split("-")))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in _parse_list(text))


def _parse_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",")]
