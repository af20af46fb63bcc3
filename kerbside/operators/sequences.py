"""Skew-tolerant window operations over the preceding rows of ordered groups.

A standard window processes a whole group in one task. Here rows are range-partitioned into *blocks*, one per task,
regardless of value distribution. A summary row per group and block aggregates the preceding blocks and sorts ahead of
the block's own rows, so no task processes more than one block or one group's summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from kerbside.session import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column per named expression with its last non-null value in the group's preceding rows.

    ``order_by`` must not be null. Wrap an expression in a struct to get the previous row's value even if it is null.
    """
    return _aggregate_preceding_rows(
        assign_range_blocks(df.withColumns(dict(value_exprs)), keys, order_by),
        keys,
        list(value_exprs),
        summarise=lambda name: max_by(name, when(col(name).isNotNull(), col("_order"))),
        accumulate=lambda name: last(name, ignorenulls=True),
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Column, index_col: str
) -> DataFrame:
    """Add a 0-based row index within each group; ``order_by`` must not be null."""
    partitioned = assign_range_blocks(
        df.withColumn(index_col, lit(1).cast("bigint")), keys, order_by
    )
    return _aggregate_preceding_rows(
        partitioned, keys, [index_col], F.sum, F.sum
    ).fillna(0, [index_col])


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Add ``_order`` and ``_block``. Range boundaries are sampled, so the result is materialized before reuse."""
    partitioned = df.withColumn("_order", order_by).repartitionByRange(*keys, "_order")
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    summarise: Callable[[str], Column],
    accumulate: Callable[[str], Column],
) -> DataFrame:
    def build_window_exprs(window) -> dict[str, Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: accumulate(name).over(preceding_rows) for name in value_cols}

    block_summaries = df.groupBy(*keys, "_block").agg(
        *(summarise(name).alias(name) for name in value_cols)
    )
    prefix_summaries = block_summaries.withColumns(
        build_window_exprs(Window.partitionBy(*keys).orderBy("_block"))
    )
    return (
        df.unionByName(prefix_summaries, allowMissingColumns=True)
        .withColumns(
            build_window_exprs(
                Window.partitionBy(*keys, "_block").orderBy(asc_nulls_first("_order"))
            )
        )
        .filter(col("_order").isNotNull())
        .drop("_order", "_block")
    )
