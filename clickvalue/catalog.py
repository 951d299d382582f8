"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from clickvalue.plans import (
    campaigns,
    dashboards,
    decisions,
    evaluation,
    features,
    funnels,
    ingestion,
    labels,
    modeling,
    quality,
    reports,
    segmentation,
)
from clickvalue.streaming import daily_traffic, funnel, history, visitors

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters)) == "spark"
    }


JOBS = discover_jobs(
    ingestion,
    funnels,
    quality,
    reports,
    labels,
    features,
    modeling,
    evaluation,
    segmentation,
    campaigns,
    dashboards,
    decisions,
    funnel,
    daily_traffic,
    history,
    visitors,
)
