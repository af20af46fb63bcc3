"""Skew-tolerant helpers for filtering, deduplicating, joining and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.numbers import percent

MAX_BROADCAST_KEYS = 2_000_000

_SALTS_PER_TASK = 8


def nulls_last(*keys: Column) -> Column:
    """Build a composite sort key that orders by each key ascending, with nulls last."""
    return struct(*(part for key in keys for part in (key.isNull(), key)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum ``order_by`` value per key. Tied rows must be identical.

    This is an aggregation, so each task shuffles at most one row per key and unused columns are pruned.
    """
    return _deduplicate_by_key(df, keys, lambda name: min_by(name, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum ``order_by`` value per key; see :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, lambda name: max_by(name, order_by))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based rank column. The limit is applied before ranking."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def share_of_total(df: DataFrame, value_col: str) -> Column:
    """Return ``value_col`` as a percentage of its sum over all rows."""
    return percent(col(value_col), df.select(F.sum(value_col)).scalar())


def prefilter_by_keys(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``history`` to the keys in ``batch``. The result may include false positives.

    A small batch's keys are broadcast as 8-byte hashes, so ``history`` is filtered during the scan without a
    shuffle. If the batch has more than ``max_keys`` rows, ``history`` is returned unfiltered.
    """
    if history.isEmpty() or batch.count() > max_keys:
        return history
    key_hashes = batch.select(xxhash64(*keys).alias("_wanted")).distinct()
    return history.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )


def drop_existing_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is already in ``existing``. ``df`` is expected to be unique by key."""
    return df.join(
        prefilter_by_keys(existing.select(key), df, [key]), key, "left_anti"
    ).select(df.columns)


def _with_salt(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Add a ``_salt`` that is deterministic across task retries. Multiple salts per task even out hash collisions."""
    return df.withColumn(
        "_salt",
        pmod(xxhash64(*id_cols), lit(_SALTS_PER_TASK * get_shuffle_partitions(df))),
    )


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    enrich_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join to a lookup table that is unique by key and may be of any size.

    Salting on ``id_cols`` spreads skewed or null join keys across all tasks. Lookup rows are replicated only for
    the salts in use. ``enrich_fn`` can add expensive columns to just the matched lookup rows.
    """
    salted = _with_salt(df, id_cols)
    matched = lookup.join(salted.select(*keys, "_salt").distinct(), list(keys))
    return salted.join(
        enrich_fn(matched) if enrich_fn else matched, [*keys, "_salt"], "left"
    ).drop("_salt")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, salting ``left`` to spread skewed keys across tasks and replicating ``right`` for the salts in use.

    ``left`` is evaluated twice and must be bit-for-bit deterministic, so materialize floating-point sums first.
    ``right`` is never broadcast: it may have been exploded to far more rows than the planner estimates.
    """
    salted = _with_salt(left, left.columns)
    replicated = right.hint("merge").join(
        salted.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows evenly so small table partitions produce one file and large ones are written in parallel."""
    return df.repartitionByRange(
        get_shuffle_partitions(df), *partition_cols, xxhash64(*id_cols)
    )


def build_partition_filter(df: DataFrame, partition_cols: Sequence[str]) -> Column:
    """Build a literal filter for the partitions in ``df``. They are calendar periods, so there are few to collect."""
    partitions = df.select(*partition_cols).distinct().collect()
    return reduce(
        and_,
        (col(name).isin([row[name] for row in partitions]) for name in partition_cols),
        lit(True),
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the substrings (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def all_present(*cols: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in cols))


def first_error_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the first error condition that is true, or null for a valid row."""
    return coalesce(*(when(is_invalid, reason) for reason, is_invalid in rules.items()))


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames based on the ``error`` column."""
    return df.filter(col("error").isNull()).drop("error"), df.filter(
        col("error").isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``tag_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
