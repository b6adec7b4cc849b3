"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillstream.plans import (
    audits,
    behaviour,
    estimates,
    ingest,
    maintenance,
    merchandise,
    monitoring,
    predictions,
    publishing,
    reports,
    streams,
)

PLAN_MODULES = (
    ingest,
    streams,
    publishing,
    maintenance,
    reports,
    monitoring,
    audits,
    behaviour,
    merchandise,
    estimates,
    predictions,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
