"""Command-line interface for running jobs and managing a stored registry."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stillroom.plans import (
    corpus,
    deliveries,
    distillation,
    evaluation,
    features,
    full_run,
    multiclass,
    ready_models,
    registry,
    runs,
    scoring,
    serving,
    students,
    sweeps,
    teacher,
)
from stillroom.registry import commands as registry_commands
from stillroom.session import build_session
from stillroom.sources import files
from stillroom.sources.records import write_records
from stillroom.streaming import registry as registry_streams
from stillroom.streaming import reviews as review_streams
from stillroom.streaming import students as student_streams
from stillroom.streaming import teacher as teacher_streams

log = logging.getLogger(__name__)

_JOB_MODULES = (
    corpus,
    features,
    teacher,
    distillation,
    ready_models,
    multiclass,
    deliveries,
    full_run,
    students,
    scoring,
    serving,
    evaluation,
    sweeps,
    runs,
    registry,
    review_streams,
    teacher_streams,
    student_streams,
    registry_streams,
)

# A job is any public function defined in these modules whose signature starts (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parameters = inspect.signature(JOBS[args.job]).parameters
    job_kwargs = {"out_dir": args.out} if args.out else {}
    sections = defaultdict(
        dict, files.read_json(spark, args.config) if args.config else {}
    )
    for name, value in args.set:
        section, _, option = name.rpartition(".")
        (sections[section] if section else job_kwargs)[option] = value
    if sections and "options" not in parameters:
        raise ValueError(f"{args.job} takes no options")
    if sections:
        job_kwargs["options"] = parameters["options"].default.override(**sections)
    if unknown := [name for name in job_kwargs if name not in list(parameters)[2:]]:
        raise ValueError(f"{args.job} takes no {', '.join(unknown)}")
    required = (
        name for name, param in parameters.items() if param.default is param.empty
    )
    if missing := [name for name in list(required)[2:] if name not in job_kwargs]:
        raise ValueError(f"{args.job} needs --set {missing[0]}=...")
    if "out_dir" in parameters and not args.out:
        log.warning(
            "without --out, the models and tables of %s are gone when it ends", args.job
        )
    return JOBS[args.job](spark, args.data, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stillroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new .parquet, .json or CSV path"
    )
    run_parser = subparsers.add_parser("run", help="run a job", parents=[output_parser])
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for the job's models, tables and reports"
    )
    run_parser.add_argument(
        "--config", help="JSON file of options, such as an earlier run's config.json"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option such as distill.alpha=0.3, or an argument of the job such as n_bins=20",
    )
    run_parser.set_defaults(handle=_run_job)
    registry_commands.add_subcommands(
        subparsers.add_parser("registry", help="use a stored registry"), output_parser
    )
    return parser


def _write_result(
    spark: SparkSession, result: DataFrame | dict, output_path: str | None
) -> None:
    if not isinstance(result, DataFrame):
        if output_path:
            files.write_json(spark, output_path, result)
        else:
            print(json.dumps(result, indent=2, default=str))
    elif not output_path:
        result.show(50, truncate=60)
    elif output_path.endswith(".parquet"):
        result.write.parquet(output_path)
    else:
        write_records(result, output_path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        sys.stdout.write(
            "".join(f"{name:28}{summary}\n" for name, summary in summaries.items())
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stillroom").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        _write_result(spark, args.handle(spark, args), args.output)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
