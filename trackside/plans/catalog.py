"""Registry of all plans and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import trackside.reports
from trackside.plans import (
    analytics,
    forecasts,
    live,
    loading,
    messages,
    monitoring,
    polling,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]
Report = Callable[..., DataFrame]

# Parameter names that reports use for their input datasets.
REPORT_INPUTS = ("history", "messages", "responses", "station_list")


def _find_public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, in pipeline order."""
    return _find_public_functions(
        [polling, messages, loading, live, monitoring, upkeep, analytics, forecasts]
    )


def get_required_inputs(report: Report) -> list[str]:
    """Return the names of the report's parameters that have no default."""
    parameters = inspect.signature(report).parameters.values()
    return [param.name for param in parameters if param.default is param.empty]


def reports() -> dict[str, Report]:
    """Return the report functions whose required parameters are all in ``REPORT_INPUTS``."""
    modules = iter_modules(trackside.reports.__path__, prefix="trackside.reports.")
    functions = _find_public_functions(import_module(module.name) for module in modules)
    return {
        name: report
        for name, report in functions.items()
        if set(get_required_inputs(report)) <= set(REPORT_INPUTS)
    }
