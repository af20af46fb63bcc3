"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate a column exactly once per row. Can be used at most once per ``select``.

    Catalyst's predicate pushdown inlines a projected expression into the filter, which would re-parse a document for
    every field the filter references. It never inlines through a generator.
    """
    return explode(array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is used, even in higher-order functions."""
    return get(transform(array(value), func), 0)
