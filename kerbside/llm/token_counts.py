"""Exact token statistics for a corpus, computed from a histogram of document lengths.

A corpus of T tokens has at most about sqrt(2T) distinct lengths, so the histogram is small enough to persist, and no
statistic requires tokenizing the corpus again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    shiftright,
    when,
)

from kerbside.llm.batches import split_batches
from kerbside.llm.corpus import select_keyed_texts
from kerbside.llm.tokenizing import Vocabulary, library_encoder
from kerbside.session import materialize

# Lengths are bucketed into bands of 2^8. T tokens fill at most sqrt(T / 2^7) bands: under a million for 100 trillion.
_BAND_BITS = 8


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, by a ``tokenizer.json``. A null or empty text has 0 tokens."""
    vocabulary = Vocabulary(docs_df.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.built(library_encoder)
        for batch in split_batches(batches):
            lengths = encoder(batch["text"]).value_lengths().cast(pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    return (
        select_keyed_texts(docs_df)
        .select("doc_id", "text")
        .mapInArrow(count_batch_tokens, "doc_id bigint, n_tokens bigint")
    )


def compute_length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Duplicate input rows are counted, and a null length counts as 0.

    - ``n_documents``: number of documents of exactly this length;
    - ``documents_from``, ``tokens_from``: number of documents of at least this length, and their total tokens;
    - ``total_documents``, ``total_tokens``: totals for the whole corpus;
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length;
    - ``cumulative_share``: fraction of documents of at most this length.
    """
    length = col("n_tokens")
    counts_df = materialize(
        lengths_df.groupBy(coalesce(length, lit(0)).cast("bigint").alias("n_tokens"))
        .agg(count("*").alias("n_documents"))
        .withColumns(
            {
                "tokens": length * col("n_documents"),
                "band": shiftright(length, _BAND_BITS),
            }
        )
    )
    descending_window = Window.orderBy(desc("band"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands_df = counts_df.groupBy("band").agg(
        F.sum("n_documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    offsets_df = bands_df.select(
        "band",
        (F.sum("documents").over(descending_window) - col("documents")).alias(
            "documents_above"
        ),
        (F.sum("tokens").over(descending_window) - col("tokens")).alias("tokens_above"),
        F.sum("documents").over(unbounded_window).alias("total_documents"),
        F.sum("tokens").over(unbounded_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(desc(length))
    cumulative_df = counts_df.join(broadcast(offsets_df), "band").select(
        "n_tokens",
        "n_documents",
        (F.sum("n_documents").over(band_window) + col("documents_above")).alias(
            "documents_from"
        ),
        (F.sum("tokens").over(band_window) + col("tokens_above")).alias("tokens_from"),
        "total_documents",
        "total_tokens",
    )
    cumulative_count = (
        col("total_documents") - col("documents_from") + col("n_documents")
    )
    return cumulative_df.withColumns(
        {
            "truncated_tokens": col("total_tokens")
            - col("tokens_from")
            + length * col("documents_from"),
            "cumulative_share": cumulative_count / col("total_documents"),
        }
    )


def compute_truncation_stats(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    limit = col("context_limit")
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
    )
    # Suffix sums decrease with length, so the maximum above a limit belongs to the first length that exceeds it.
    docs_cut, cut_doc_tokens = (
        F.max(when(col("n_tokens") > limit, col(name)).otherwise(0))
        for name in ("documents_from", "tokens_from")
    )
    n_lost = cut_doc_tokens - limit * docs_cut
    return exploded_df.groupBy(limit).agg(
        docs_cut.alias("documents_cut"),
        (F.max("total_tokens") - n_lost).alias("tokens_kept"),
        n_lost.alias("tokens_lost"),
    )


def compute_length_quantiles(
    histogram_df: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the smallest observed ``n_tokens`` that covers each requested ``share`` (0 to 1) of the documents."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("Shares must lie between 0 and 1.")
    decimal_quantiles = lit([Decimal(str(quantile)) for quantile in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_count = (
        col("total_documents") - col("documents_from") + col("n_documents")
    )
    return (
        histogram_df.withColumn("share", explode(decimal_quantiles))
        .filter(cumulative_count >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
