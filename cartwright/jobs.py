"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("cartwright.models", "cartwright.plans", "cartwright.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[Function: Callable[..., DataFrame]](function: Function) -> Function:
    """Register a job and return it unchanged. Jobs take a SparkSession and a raw feed directory."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs that process the business feeds and return them keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
