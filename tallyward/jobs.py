"""Job discovery. A job is a public function that takes ``spark`` and ``source`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyward import year_end

Job = Callable[..., DataFrame]

PACKAGES = "plans models quality reports receivables pricing patients estimates learning streaming".split()


def get_jobs() -> dict[str, Job]:
    """Return all jobs found in ``PACKAGES``, keyed by name."""
    jobs = {}
    for name in PACKAGES:
        package = importlib.import_module(f"tallyward.{name}")
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            jobs |= _get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_year_end_jobs() -> dict[str, Job]:
    """Return the jobs with fixed dates for the year-end close, keyed by name."""
    return _get_module_jobs(year_end)


def _get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
