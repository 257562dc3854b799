"""Prevent Spark from evaluating an expression repeatedly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so downstream filters read the resulting column instead of recomputing it.

    Predicate pushdown through a projection inlines the projected expression into the filter once
    per reference. Spark cannot push the filter below a generator, even a single-element one.
    """
    return F.explode(F.array(value))
