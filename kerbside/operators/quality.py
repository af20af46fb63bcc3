"""Data quality rules. All rules in a suite are evaluated in a single table scan."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from kerbside.functions.numbers import percent
from kerbside.operators.columns import find_matching_columns, quoted_col
from kerbside.operators.rows import union_by_name, union_tagged

log = logging.getLogger(__name__)

# The minimum pass rate for each grade.
GRADE_THRESHOLDS = {"Excellent": 90, "Good": 75, "Acceptable": 50}
LOWEST_GRADE = "Poor"
MAX_PLAUSIBLE_COUNT = 50_000

RESULT_SCHEMA = "dataset string, column_name string, rule string, element_count bigint, unexpected_count bigint, success boolean"


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for one column.

    ``unexpected`` takes the column and its type, and returns a predicate for failing rows, or None if not applicable.
    """

    column: str
    name: str
    unexpected: Callable[[Column, DataType], Column | None]


def not_null(column: str) -> Rule:
    """Expect the column to contain no nulls."""
    return Rule(column, "not_null", lambda value, _: value.isNull())


def between(column: str, low: float, high: float | None = None) -> Rule:
    """Expect values in an inclusive range with an optional upper bound. Nulls pass."""

    def is_out_of_range(value: Column, data_type: DataType) -> Column | None:
        if not isinstance(data_type, NumericType):
            return None
        return value < low if high is None else ~value.between(low, high)

    return Rule(column, "between", is_out_of_range)


def of_type(column: str, expected_type: type[DataType]) -> Rule:
    """Expect the column to have the given type. On a mismatch, every row counts as unexpected."""
    return Rule(
        column,
        "of_type",
        lambda _, data_type: lit(not isinstance(data_type, expected_type)),
    )


def suggest_rules(
    columns: Sequence[str],
    identifier_hints: Sequence[str] = (),
    count_hints: Sequence[str] = (),
) -> list[Rule]:
    """Infer rules from column names: a null check on the first identifier and a range check on every count."""
    id_rules = [
        not_null(name) for name in find_matching_columns(columns, identifier_hints)[:1]
    ]
    return id_rules + [
        between(name, 0, MAX_PLAUSIBLE_COUNT)
        for name in find_matching_columns(columns, count_hints)
    ]


def validate(
    table: DataFrame, dataset: str, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule and group. Rules that cannot be evaluated fail with a null count; the rest still run."""
    rule_results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count("*").alias("element_count"),
            _unexpected_count(table, rule).alias("unexpected_count"),
        )
        for rule in rules
    ]
    schema = "array<struct<column_name string, rule string, element_count bigint, unexpected_count bigint>>"
    return (
        table.groupBy(*by)
        .agg(array(*rule_results).cast(schema).alias("outcomes"))
        .select(*by, lit(dataset).alias("dataset"), inline("outcomes"))
        .withColumn("success", col("unexpected_count").eqNullSafe(0))
    )


def _unexpected_count(table: DataFrame, rule: Rule) -> Column:
    if rule.column in table.columns:
        is_unexpected = rule.unexpected(
            quoted_col(rule.column), table.schema[rule.column].dataType
        )
        if is_unexpected is not None and _is_resolvable(table, is_unexpected):
            return count_if(is_unexpected)
    log.warning("Rule %s cannot be evaluated on column %s.", rule.name, rule.column)
    return lit(None).cast("bigint")


def _is_resolvable(table: DataFrame, condition: Column) -> bool:
    try:
        return bool(table.filter(condition).columns)
    except AnalysisException:
        return False


def grade_columns() -> dict[str, Column]:
    """Derive ``pass_rate`` and ``grade`` from ``passed`` and ``rules``. Both are null when there are no rules."""
    rate = percent(col("passed"), col("rules"))
    thresholds = GRADE_THRESHOLDS | {LOWEST_GRADE: 0}
    return {
        "pass_rate": rate,
        "grade": coalesce(
            *(when(rate >= min_rate, grade) for grade, min_rate in thresholds.items())
        ),
    }


def build_scorecard(
    results: DataFrame, expected_datasets: Sequence[str] = ()
) -> DataFrame:
    """Grade each dataset and add an ``overall`` rollup. Expected datasets with no results show 0 of 0 rules passed."""
    placeholders = results.sparkSession.range(1).select(
        explode(lit(list(expected_datasets)).cast("array<string>")).alias("dataset")
    )
    counts = count("success").alias("rules"), count_if("success").alias("passed")
    scores = union_by_name([results, placeholders]).rollup("dataset").agg(*counts)
    return scores.withColumns(grade_columns()).fillna("overall", ["dataset"])


def check_table_health(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return each table's row count, column count and ``status``: ``ok``, ``empty`` or ``missing`` (if None)."""

    def compute_size(table: DataFrame | None) -> DataFrame:
        if table is None:
            return spark.range(1).select(
                lit(None).cast("bigint"), lit(None).cast("int")
            )
        return table.agg(count("*"), lit(len(table.columns)))

    sizes = {
        name: compute_size(table).toDF("row_count", "column_count")
        for name, table in tables.items()
    }
    status = (
        when(isnull("row_count"), "missing")
        .when(col("row_count") > 0, "ok")
        .otherwise("empty")
    )
    return union_tagged(sizes, "dataset").withColumn("status", status)
