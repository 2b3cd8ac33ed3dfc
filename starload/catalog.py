"""Catalog of jobs that can be run by name.

A job is a public function that takes a SparkSession and a data directory and returns a DataFrame.
Jobs that write tables also take an ``output_dir``, which defaults to a new path in the session's
scratch directory. Jobs only select their inputs: the logic lives in the accompanying DataFrame functions.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starload.sources import tables

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "starload.models",
    "starload.plans",
    "starload.quality",
    "starload.reports",
    "starload.sources",
)
_JOB_PARAMETERS = (["spark", "data_dir"], ["spark", "data_dir", "output_dir"])


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    is_helper = (
        function.__name__.startswith("_") or function.__module__ == tables.__name__
    )
    return (
        not is_helper
        and list(inspect.signature(function).parameters) in _JOB_PARAMETERS
    )
