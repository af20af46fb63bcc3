"""Helpers for building document keys and joining per-document results back to the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    flatten,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.operators.rows import prefilter_by_keys, salted_join

DOC_KEY = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY} struct<no_id: boolean, id: bigint, hash: bigint>"

# Row limit for broadcasting a table with a few numeric columns, which amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def doc_key() -> Column:
    """Build the struct key that identifies a document and sorts in document order. Its fields are never null."""
    doc_id = col("doc_id").cast("bigint")
    fields = {
        "no_id": doc_id.isNull(),
        "id": zeroifnull(doc_id),
        "hash": xxhash64(doc_id, "text"),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        doc_key().alias(DOC_KEY),
        col("doc_id").cast("bigint"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )


def join_texts(docs: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Add ``doc_id`` and ``text`` to a materialized table that has one row per ``doc_key``."""
    return prefilter_by_keys(select_keyed_texts(docs), keyed_rows, [DOC_KEY]).join(
        keyed_rows, DOC_KEY
    )


def get_unused_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for name in (f"_{prefix}_{suffix}" for suffix in count())
        if name not in existing_names
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` as one struct column. Return the joined DataFrame and that column's name."""
    result_col = get_unused_column_name(docs, "findings")
    result_structs = results.select(struct(*results.columns).alias(result_col))
    return (
        docs.join(result_structs, doc_key() == col(result_col)[DOC_KEY], "left"),
        result_col,
    )


def filter_documents(
    docs: DataFrame, doc_keys: DataFrame, keep_listed: bool
) -> DataFrame:
    """Semi join (if ``keep_listed``) or anti join ``docs`` to a materialized ``doc_key`` table, broadcast if small."""
    key_col = get_unused_column_name(docs, "listed")
    keys = doc_keys.select(col(DOC_KEY).alias(key_col))
    keys = broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
    return docs.join(
        keys, doc_key() == col(key_col), "left_semi" if keep_listed else "left_anti"
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized numeric table, using a broadcast join if it is small and a salted join otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys))
    return salted_join(rows, lookup, keys)


def indices(length: Column) -> Column:
    """Return the array ``[0, ..., length - 1]``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(
        array().cast("array<int>")
    )


def spans_to_positions(spans: Column) -> Column:
    """Return the distinct positions covered by an array of spans, each with a ``start`` and a positive ``length``."""
    return array_distinct(
        flatten(
            transform(
                spans,
                lambda span: sequence(
                    span["start"], span["start"] + span["length"] - 1
                ),
            )
        )
    )
