"""Command-line interface with one subcommand per job in `reelyard.plans` and job parameters exposed as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from reelyard.operators.lineage import new_checkpoint_path, temporary_steps
from reelyard.plans import (
    episodes,
    graph_loads,
    predictions,
    purchases,
    store_reports,
    streams,
    viewers,
)
from reelyard.session import build_session

JOB_MODULES = (
    purchases,
    store_reports,
    graph_loads,
    episodes,
    viewers,
    streams,
    predictions,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelyard", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
        subparser.add_argument(
            "--save-to",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job_name = args.pop("job")
    save_to = args.pop("save_to")
    spark = build_session(f"reelyard {job_name}")
    if "output_dir" in args and not args["output_dir"]:
        args["output_dir"] = new_checkpoint_path(spark, "trial")
        print(
            f"No --output-dir was given: this is a trial run into {args['output_dir']}",
            file=sys.stderr,
        )
    with temporary_steps(spark):
        result = discover_jobs(modules)[job_name](spark, **args)
        if save_to:
            result.write.parquet(save_to)
        else:
            result.show(truncate=60)


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        options = {"nargs": "+", "type": get_args(param_type)[0]}
    elif param_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    else:
        options = {"type": date.fromisoformat if param_type is date else param_type}
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}
