"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOB_PACKAGES = ("analytics", "ml", "models", "plans", "quality", "sources", "streaming")

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the modules in ``JOB_PACKAGES`` and return all registered jobs, keyed and sorted by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"quayside.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
