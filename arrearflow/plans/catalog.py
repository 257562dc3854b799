"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrearflow.plans import (
    audit,
    landing,
    loads,
    movements,
    payments,
    publishing,
    streams,
    tables,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (
            loads,
            publishing,
            landing,
            tables,
            payments,
            movements,
            audit,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
