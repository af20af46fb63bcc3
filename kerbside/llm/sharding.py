"""Assign rows to shards in a deterministic pseudo-random order that can be computed independently for each row.

Rows are numbered, and the numbers are permuted by a Feistel network with cycle walking (Black and Rogaway, *Ciphers
with Arbitrary Finite Domains*, 2002). Only built-in column expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbside.llm.corpus import indices, get_unused_column_name
from kerbside.session import materialize

_ROUNDS = 8
# Cycle walking only continues from out-of-range values, of which there are at most 2 * sqrt(size). If there are more
# than this limit, the probability of reaching it is below 2^-250, and doing so raises an error instead of truncating.
_MAX_STEPS = 64
# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size`` - 1, determined by ``seed``."""

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        """The modulus of each Feistel half: the side of the smallest square that covers the domain."""
        return math.isqrt(max(self.size - 1, 0)) + 1

    def position_of(self, number: Column) -> Column:
        """Return the permuted position of ``number``."""

        def forward_round(left: Column, right: Column, round_: Column) -> Column:
            return right * self._side + (left + self._noise(right, round_)) % self._side

        return self._walk(number, forward_round, list(range(_ROUNDS)))

    def number_at(self, position: Column) -> Column:
        """Return the number that maps to ``position`` (the inverse permutation)."""

        def inverse_round(left: Column, right: Column, round_: Column) -> Column:
            return (
                pmod(right - self._noise(left, round_), self._side) * self._side + left
            )

        return self._walk(position, inverse_round, list(reversed(range(_ROUNDS))))

    def _noise(self, half: Column, round_: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("bigint"), round_, half), self._side)

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column, Column], Column],
        rounds: list[int],
    ) -> Column:
        """Apply the Feistel network repeatedly until the result is below ``size`` (cycle walking)."""

        def apply_network(value: Column) -> Column:
            return aggregate(
                lit(rounds),
                value,
                lambda acc, round_: round_fn(
                    _integer_divide(acc, self._side), acc % self._side, round_
                ),
            )

        return aggregate(
            indices(lit(min(self._side**2 - self.size, _MAX_STEPS))),
            apply_network(start.cast("bigint")),
            lambda value, _: when(value < self.size, value).otherwise(
                apply_network(value)
            ),
            lambda value: when(value < self.size, value).otherwise(
                raise_error("A cycle walk did not end.")
            ),
        )


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("bigint"))


def assign_row_numbers(df: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """Add a zero-based ``row_number`` ordered by ``key`` with nulls last, and return the result with its row count.

    Ties are broken by a hash of the whole row, which also spreads a skewed key across tasks. Each range partition is
    numbered in its own task, and only the per-partition counts are gathered.
    """
    hash_col, index_col, part_col, offset_col = (
        get_unused_column_name(df, prefix)
        for prefix in ("tie", "local", "block", "before")
    )
    sort_cols = [col(key).asc_nulls_last(), col(hash_col)]
    # Serialize to JSON first: maps cannot be hashed, and a null would otherwise hash the same in any column.
    hashed_df = df.withColumn(hash_col, xxhash64(to_json(struct("*"))))
    sorted_df = materialize(
        hashed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                part_col: spark_partition_id(),
                index_col: monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    counts_df = materialize(sorted_df.groupBy(part_col).count())
    offsets_df = counts_df.select(
        part_col,
        (F.sum("count").over(Window.orderBy(part_col)) - col("count")).alias(
            offset_col
        ),
    )
    numbered_df = sorted_df.join(broadcast(offsets_df), part_col).withColumn(
        "row_number", col(offset_col) + col(index_col)
    )
    return (
        numbered_df.drop(hash_col, index_col, part_col, offset_col),
        counts_df.agg(F.sum("count")).first()[0] or 0,
    )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on the input
    partitioning. Every row gets its own slot, including duplicates and rows with nulls, regardless of its text.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, n_rows = assign_row_numbers(df, key)
    pos_col = get_unused_column_name(numbered_df, "position")
    return (
        numbered_df.withColumn(
            pos_col, Permutation(n_rows, seed).position_of(col("row_number"))
        )
        .withColumns(
            {
                "shard": (col(pos_col) % n_shards).cast("int"),
                "slot": _integer_divide(col(pos_col), n_shards),
            }
        )
        .drop(pos_col)
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Compute the ``row_number`` that :func:`assign_shards` assigns to a shard and slot, without reading any data."""
    return Permutation(n_rows, seed).number_at(slot * n_shards + shard)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new directory per shard, with rows sorted by slot in file name order. A shard can span many tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
