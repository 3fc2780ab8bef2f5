"""Job discovery. A job is a public function whose first parameters are ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from forecourt import models, plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                param_names = list(inspect.signature(func).parameters)
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and param_names[:2] == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs


def writes_tables(job: Job) -> bool:
    """Return whether a job writes tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
