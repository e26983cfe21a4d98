"""Registry of the named queries from all plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flightmill.plans import models, predictions, reports, upkeep, visits

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries from the plan modules, keyed by name."""
    return get_public_functions(reports, visits, upkeep, models, predictions)
