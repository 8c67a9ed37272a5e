"""Run a job from the command line: `python -m wickwatch JOB --input FOLDER [--output FOLDER] [--set NAME=VALUE]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Mapping, Sequence
from typing import Any

from wickwatch.catalog import Job, discover_jobs
from wickwatch.session import build_session
from wickwatch.sources.sinks import OutputFolder


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """List the available jobs, describe a job or run it, depending on the arguments."""
    available = available or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="wickwatch", description="Run one job, or list them all."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=available,
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument(
        "--input",
        help="folder of the input tables; leave out to see the job's description",
    )
    parser.add_argument(
        "--output",
        help="folder for the job's tables; leave out to print some rows instead",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, as JSON or text",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in available.items()
            )
        )
        return
    job = available[args.job]
    if args.input is None:
        print(
            inspect.getdoc(job),
            *(
                f"  {name} = {value!r}"
                for name, value in _get_option_defaults(job).items()
            ),
            sep="\n",
        )
        return
    try:
        options = parse_options(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    _run(job, args.input, args.output, options)


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Turn `name=value` texts into a job's keyword arguments. `settings.method=drift` sets one field of an option."""
    defaults, options = _get_option_defaults(job), {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        if name == "load_model":
            value = pkgutil.resolve_name(value)
        options[name] = _coerce_option(
            options.get(name, defaults[name]), {field: value} if field else value
        )
    return options


def _run(
    job: Job, input_dir: str, output_dir: str | None, options: Mapping[str, Any]
) -> None:
    """Run a job, writing to `output_dir` if given and printing a preview otherwise.

    If the job does not write its own output, its result is saved to a table named after the job.
    """
    spark = build_session()
    if output_dir is None:
        job(spark, input_dir, **options).show(truncate=40)
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, input_dir, output_dir, **options)
    else:
        OutputFolder(spark, output_dir).table(job.__name__).overwrite(
            job(spark, input_dir, **options)
        )


def _get_option_defaults(job: Job) -> dict[str, Any]:
    return job.__kwdefaults__ or {}


def _coerce_option(default: Any, value: Any) -> Any:
    """Convert parsed JSON to the dataclasses used by `default` (settings, rules or selectors), if any."""
    if dataclasses.is_dataclass(default):
        return dataclasses.replace(default, **value)
    if isinstance(default, tuple) and dataclasses.is_dataclass(default[0]):
        return tuple(type(default[0])(**fields) for fields in value)
    if isinstance(default, dict) and dataclasses.is_dataclass(
        first_default := next(iter(default.values()))
    ):
        return {name: type(first_default)(**fields) for name, fields in value.items()}
    return value
