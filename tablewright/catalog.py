"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tablewright import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(
    packages: Sequence[ModuleType] = (plans, streaming)
) -> dict[str, Job]:
    """Return the public functions in ``packages`` that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and function.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, if any. The query reads views named after the job's tables."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
