"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from citeloom.plans import (
    both_networks,
    citation_networks,
    citation_structure,
    coauthor_networks,
    coauthor_structure,
    cohorts,
    dashboards,
    estimates,
    extracts,
    fields,
    files,
    impact,
    institutions,
    predictions,
    publishing,
    quality,
    site,
    updates,
)
from citeloom.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    cohorts,
    extracts,
    dashboards,
    citation_networks,
    coauthor_networks,
    publishing,
    site,
    files,
    quality,
    institutions,
    fields,
    impact,
    updates,
    streams,
    citation_structure,
    coauthor_structure,
    both_networks,
    estimates,
    predictions,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return inspect.getfullargspec(inspect.unwrap(member)).args == ["spark", "data_dir"]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the functions in the modules whose positional parameters are `(spark, data_dir)`."""
    members = (member for module in modules for member in vars(module).items())
    return {name: member for name, member in members if _is_job(member)}


JOBS = discover_jobs(*_MODULES)
