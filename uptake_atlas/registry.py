"""Registry of the jobs available on the command line, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("uptake_atlas.plans", "uptake_atlas.streaming")
_AnyJob = TypeVar("_AnyJob", bound=Job)
_jobs: dict[str, Job] = {}


def job(function: _AnyJob) -> _AnyJob:
    """Register a function taking ``(spark, data_dir)`` as a command-line job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job packages and return all registered jobs, sorted by module."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))
