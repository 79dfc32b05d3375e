"""Command-line interface: ``wickline <job> <data_dir> [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import GATES, JOBS
from wickline.session import build_session
from wickline.sources.inputs import StatefulDataDir

Jobs = Mapping[str, Callable[..., DataFrame]]

_CONVERTERS: dict[str, Callable[[str], object]] = {
    "int": int,
    "float": float,
    "str": str,
    "Sequence[str]": lambda text: [
        item.strip() for item in text.split(",") if item.strip()
    ],
    "Mapping[str, object]": json.loads,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wickline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--state-dir",
            metavar="FOLDER",
            help="read the tables that jobs keep in this --out-dir",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=_CONVERTERS[type_name], required=True)
    elif parameter.name == "as_of":
        parser.add_argument(
            flag, type=int, default=int(time.time()), help="epoch seconds; default: now"
        )
    else:
        parser.add_argument(
            flag,
            type=_CONVERTERS[type_name],
            default=parameter.default,
            help="default: %(default).60s",
        )


def _report_failures(result_df: DataFrame, passed_col: str, label_expr: str) -> int:
    failure_count = 0
    for failure_count, (label,) in enumerate(
        result_df.filter(~F.col(passed_col)).selectExpr(label_expr).toLocalIterator(),
        start=1,
    ):
        print(f"FAILED {label}", file=sys.stderr)
    return failure_count


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
) -> int:
    """Run a job and show or save its result. Return 0 on success, 1 if a quality gate fails, or 2 for invalid input."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save")
    if state_dir := options.pop("state_dir"):
        data_dir = StatefulDataDir(data_dir, state_dir)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = jobs[job_name](spark or build_session(), data_dir, **options)
    except ValueError as error:
        print(f"wickline {job_name}: {error}", file=sys.stderr)
        return 2
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
    return (
        1 if job_name in GATES and _report_failures(result_df, *GATES[job_name]) else 0
    )
