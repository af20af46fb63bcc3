"""Numeric parsing, percentages and file sizes. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    isnan,
    lit,
    nullifzero,
    size,
    substring_index,
    transform,
    try_divide,
    when,
)

# Limit the integer part to 308 digits so that every match is finite as a double.
_NUMBER_PATTERN = r" *+[+-]?+[0-9]{1,308}+(?:\.[0-9]++)?+ *+"
_DECIMAL_PATTERN = rf"\A{_NUMBER_PATTERN}\z"
_DECIMAL_LIST_PATTERN = rf"\A{_NUMBER_PATTERN}(?:;{_NUMBER_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse plain decimal notation as a double. Stricter than a cast: ``NaN``, ``1e3`` and ``12,5`` return null."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimals(texts: Column) -> Column:
    """Apply :func:`parse_decimal` to each element of an array.

    The common all-valid case takes a single regex match, which is several times faster than one match per element.
    """
    all_valid = array_join(texts, ";").rlike(_DECIMAL_LIST_PATTERN)
    return when(all_valid, texts.try_cast("array<double>")).otherwise(
        transform(texts, parse_decimal)
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer as a bigint. Return null if it is invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_truncated(text: Column) -> Column:
    """Parse a decimal number and truncate it to an int, so that ``2019.0`` becomes 2019."""
    return when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, which aggregations ignore rather than propagate."""
    return when(~isnan(value), value)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles. Return 0 if it is empty, or null if any element is null."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty or contains a null."""
    return try_divide(array_sum(values), size(values))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is 0."""
    return percent(current - previous, previous)


def size_kb(size_bytes: Column) -> Column:
    """Convert bytes to kilobytes without rounding."""
    return size_bytes / 1024


def size_mb(size_bytes: Column) -> Column:
    """Convert bytes to megabytes, rounded to two decimal places. Logs use 0 for an unknown size, so 0 returns null."""
    return F.round(nullifzero(size_bytes) / 1024**2, 2)
