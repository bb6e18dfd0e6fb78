"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.plans import (
    commerce,
    customers,
    explanations,
    features,
    forecast,
    inventory,
    loading,
    profit,
    profit_report,
    seasonality,
    traffic,
    traffic_report,
)
from tillbook.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    commerce,
    profit_report,
    profit,
    customers,
    inventory,
    traffic_report,
    traffic,
    seasonality,
    features,
    forecast,
    explanations,
    streams,
)


def discover_jobs(modules: Iterable[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
