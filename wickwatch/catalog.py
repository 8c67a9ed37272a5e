"""Discovery of batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from wickwatch import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name and ordered by module."""
    return {
        name: job
        for module in iter_job_modules()
        for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` whose first parameters are `spark, input_dir`."""
    return {
        name: member for name, member in vars(module).items() if _is_job(member, module)
    }


def iter_job_modules(sql: bool = False) -> Iterator[ModuleType]:
    """Yield the job modules in `plans` and `streaming`, or their reference SQL modules if `sql` is true."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql") == sql:
                yield importlib.import_module(module_info.name)


def _is_job(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    )
