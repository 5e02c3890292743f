"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake.jobs import (
    charts,
    cohorts,
    deliveries,
    diagnoses,
    genomics,
    governance,
    incremental,
    labs,
    lake,
    medications,
    models,
    patients,
    quality,
    streams,
)

_MODULES = (
    lake,
    deliveries,
    quality,
    patients,
    labs,
    genomics,
    diagnoses,
    medications,
    cohorts,
    charts,
    governance,
    incremental,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
