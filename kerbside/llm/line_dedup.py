"""Deduplicate blocks of lines across the corpus using content-defined chunking.

A rolling hash over the hashes of adjacent lines marks boundaries, so a block is split the same way wherever it
appears. The lines between two boundaries form a chunk. Because a duplicate block rarely starts and ends on a boundary,
the spans from each line to the next and the previous boundary are also chunks.

Only fingerprints are shuffled for the full set of chunks. Chunks that share a fingerprint are then fetched and compared
byte by byte, and all but the first occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from kerbside.functions.evaluation import bind_value
from kerbside.llm.batches import split_batches
from kerbside.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELD,
    spans_to_positions,
    filter_documents,
    indices,
    select_keyed_texts,
    join_texts,
    join_document_results,
)
from kerbside.llm.shingles import Similarity, with_shingles
from kerbside.operators.rows import salted_join
from kerbside.session import materialize, register_module_by_value

register_module_by_value(__name__)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 2**61 - 1
_DOC_PAIR_KEY = [DOC_KEY, "source"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping lines into chunks. Blank lines are not counted and belong to the enclosing chunk.

    The rolling hash spans ``window`` lines and marks a boundary every ``spacing`` lines on average. A chunk ends at the
    first boundary where it has at least two lines and ``min_words`` words, or earlier if it reaches ``max_lines`` lines
    or exceeds ``max_words`` words. A short line is therefore never removed on its own, while a duplicate run of whole
    lines with more than ``max_words`` words is always removed in full, even if it is a single unwrapped paragraph.
    """

    window: int = 2
    spacing: int = 3
    min_words: int = 8
    max_words: int = 50
    max_lines: int = 16

    def boundaries(self, line_hashes: list[int]) -> list[bool]:
        """Return a flag per line indicating whether a chunk boundary follows it."""
        outgoing_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        rolling_hash, is_boundary = 0, []
        for i, incoming_hash in enumerate(line_hashes):
            outgoing_hash = line_hashes[i - self.window] if i >= self.window else 0
            rolling_hash = (
                rolling_hash * _HASH_BASE
                + incoming_hash
                - outgoing_hash * outgoing_weight
            ) % _HASH_MODULUS
            is_boundary.append(
                rolling_hash % self.spacing == 0 and i >= self.window - 1
            )
        return is_boundary

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the chunks of a text as (start line, line count, fingerprint) tuples."""
        lines = text.split(b"\n")
        non_blank_lines = [
            (line_number, word_count)
            for line_number, line in enumerate(lines)
            if (word_count := len(line.split()))
        ]
        line_numbers, word_count = [
            line_number for line_number, _ in non_blank_lines
        ], [word_count for _, word_count in non_blank_lines]
        is_boundary = self.boundaries(
            [
                xxhash.xxh3_64_intdigest(lines[line_number])
                for line_number in line_numbers
            ]
        )
        spans = {
            span
            for i in range(len(word_count))
            for step in (1, -1)
            if (span := self._reach(i, step, word_count, is_boundary))
        }
        bounds = sorted(
            (line_numbers[first], line_numbers[last] + 1) for first, last in spans
        )
        return [
            (start, end - start, _fingerprint(b"\n".join(lines[start:end])))
            for start, end in bounds
        ]

    def _reach(
        self, origin: int, step: int, word_counts: list[int], is_boundary: list[bool]
    ) -> tuple[int, int] | None:
        """Extend a chunk forwards or backwards from ``origin`` and return its first and last line, or None."""
        total_words = 0
        for i in range(origin, len(word_counts) if step > 0 else -1, step):
            first, last = min(origin, i), max(origin, i)
            total_words += word_counts[i]
            if total_words > self.max_words or last - first + 1 >= self.max_lines:
                return first, last
            # A boundary is valid only if its entire rolling hash window lies within the chunk.
            if (
                last - first + 1 >= max(self.window, 2)
                and total_words >= self.min_words
            ):
                if (
                    i in (0, len(word_counts) - 1)
                    or is_boundary[last if step > 0 else first + self.window - 1]
                ):
                    return first, last
        return None


def _fingerprint(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def fingerprint_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return one row per chunk with ``doc_key``, ``start`` and ``length`` (in lines), and ``fingerprint``."""
    chunk_type = pa.struct(
        [("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64())]
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = [chunking.chunks(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    DOC_KEY: batch[DOC_KEY],
                    "chunks": pa.array(chunks, pa.list_(chunk_type)),
                }
            )

    texts = select_keyed_texts(docs).select(DOC_KEY, col("text").cast("binary"))
    schema = f"{DOC_KEY_FIELD}, chunks array<struct<start: int, length: int, fingerprint: bigint>>"
    return texts.mapInArrow(chunk_batches, schema).select(DOC_KEY, inline("chunks"))


def find_duplicate_chunks(
    docs: DataFrame, chunks: DataFrame, with_sources: bool = False
) -> DataFrame:
    """Return the chunks that are exact duplicates of an earlier chunk, as a ``spans`` array per ``doc_key``.

    ``with_sources`` adds a ``source`` to each span: its own document if the chunk occurs earlier there, otherwise the
    first document that contains it.
    """
    chunks = materialize(chunks)
    fingerprint_counts = chunks.groupBy("fingerprint").agg(
        count("*").alias("count"), F.min(DOC_KEY).alias("source")
    )
    candidate_chunks = salted_join(
        chunks, fingerprint_counts.filter(col("count") > 1), ["fingerprint"]
    )
    fields = ["start", "length"]
    if with_sources:
        is_repeat_in_doc = col("start") > F.min("start").over(
            Window.partitionBy(DOC_KEY, "fingerprint")
        )
        source = when(is_repeat_in_doc, col(DOC_KEY)).otherwise(col("source"))
        candidate_chunks = candidate_chunks.repartition(DOC_KEY).withColumn(
            "source", source
        )
        fields = [*fields, "source"]
    candidate_spans = materialize(
        _collect_spans_by_document(candidate_chunks, fields, "spans")
    )

    def extract_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            return span.withField(
                "content",
                array_join(F.slice(lines, span["start"] + 1, span["length"]), "\n"),
            )

        return transform("spans", with_content)

    chunk_contents = join_texts(docs, candidate_spans).select(
        DOC_KEY, inline(bind_value(split("text", "\n"), extract_contents))
    )
    # Grouping by content performs the byte comparison. Partial aggregation keeps a very common chunk from causing skew.
    first_occurrences = chunk_contents.groupBy("content").agg(
        F.min(struct(DOC_KEY, *fields)).alias("first")
    )
    original_spans = _collect_spans_by_document(
        first_occurrences.select("first.*"), fields, "originals"
    )
    duplicate_spans = coalesce(array_except("spans", "originals"), col("spans"))
    return (
        candidate_spans.join(original_spans, DOC_KEY, "left")
        .select(DOC_KEY, duplicate_spans.alias("spans"))
        .filter(size("spans") > 0)
    )


def _collect_spans_by_document(
    chunks: DataFrame, fields: list[str], output_col: str
) -> DataFrame:
    return chunks.groupBy(DOC_KEY).agg(collect_set(struct(*fields)).alias(output_col))


def _exclude_near_duplicate_spans(
    docs: DataFrame, duplicate_spans: DataFrame, similarity: Similarity
) -> DataFrame:
    """Exclude spans whose document is similar to their ``source`` both before and after all other spans are removed."""
    sources = duplicate_spans.select(
        DOC_KEY, explode(array_distinct("spans.source")).alias("source")
    )
    pairs = _filter_by_size_ratio(
        docs, sources.filter(col(DOC_KEY) != col("source")), similarity
    )
    similar_pairs = materialize(
        pairs.join(
            _filter_dissimilar_pairs(pairs, _get_pair_texts(docs, pairs), similarity),
            _DOC_PAIR_KEY,
            "left_anti",
        )
    )
    original_texts = materialize(
        _get_pair_texts(docs, similar_pairs).join(duplicate_spans, DOC_KEY, "left")
    )
    # Iterate to a fixed point: a document that is no longer exempt loses lines, which can in turn make it dissimilar
    # to its own near duplicates.
    while True:
        deduped_texts = _exclude_spans_by_source(original_texts, similar_pairs).select(
            DOC_KEY, _remove_lines(spans_to_positions(col("spans"))).alias("text")
        )
        dissimilar_pairs = materialize(
            _filter_dissimilar_pairs(similar_pairs, deduped_texts, similarity)
        )
        if not dissimilar_pairs.count():
            return _exclude_spans_by_source(duplicate_spans, similar_pairs).filter(
                size("spans") > 0
            )
        similar_pairs = materialize(
            similar_pairs.join(dissimilar_pairs, _DOC_PAIR_KEY, "left_anti")
        )


def _get_pair_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    keys = materialize(
        pairs.select(explode(array(*_DOC_PAIR_KEY)).alias(DOC_KEY)).distinct()
    )
    return select_keyed_texts(filter_documents(docs, keys, keep_listed=True)).select(
        DOC_KEY, "text"
    )


def _filter_by_size_ratio(
    docs: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs whose shingle set size ratio, an upper bound on their Jaccard similarity, meets the threshold."""
    shingle_sets = with_shingles(_get_pair_texts(docs, pairs), similarity)
    sizes = materialize(
        shingle_sets.select(
            DOC_KEY, size("shingles").cast("bigint").alias("own")
        ).distinct()
    )
    pair_sizes = salted_join(pairs, sizes.toDF("source", "other"), ["source"]).join(
        sizes, DOC_KEY
    )
    has_similar_size = (
        least("own", "other") * 100 >= greatest("own", "other") * similarity.percent
    )
    return materialize(pair_sizes.filter(has_similar_size).select(*_DOC_PAIR_KEY))


def _filter_dissimilar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose ``texts`` fall below the Jaccard similarity threshold, using their full shingle sets."""
    shingle_sets = materialize(
        with_shingles(texts.dropDuplicates([DOC_KEY]), similarity)
    )
    pair_shingles = salted_join(
        pairs, shingle_sets.toDF("source", "other"), ["source"]
    ).join(shingle_sets.hint("merge"), DOC_KEY)
    intersection_size = size(array_intersect("shingles", "other")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("other")
    # The size of the union is total_size - intersection_size.
    is_similar = (total_size > 0) & (
        intersection_size * (100 + similarity.percent)
        >= total_size * similarity.percent
    )
    return pair_shingles.filter(~is_similar).select(*_DOC_PAIR_KEY)


def _exclude_spans_by_source(df: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    """Drop from each row the ``spans`` whose source is paired with its document in ``similar_pairs``."""
    exempt_sources = similar_pairs.groupBy(DOC_KEY).agg(
        collect_list("source").alias("spared")
    )
    remaining_spans = F.filter(
        "spans",
        lambda span: col("spared").isNull() | ~array_contains("spared", span["source"]),
    )
    return (
        df.join(exempt_sources, DOC_KEY, "left")
        .withColumn("spans", remaining_spans)
        .drop("spared")
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` without the given lines, or unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(indices(size(lines)), line_numbers)
        return array_join(
            transform(remaining_line_numbers, lambda i: get(lines, i)), "\n"
        )

    return when(line_numbers.isNull(), col("text")).otherwise(
        bind_value(split("text", "\n"), join_remaining_lines)
    )


def remove_repeated_lines(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    count_as: str = "n_lines_removed",
    spare_copies: bool = False,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and add the number of removed lines as column ``count_as``.

    The first occurrence, by document order and then position, is kept, so no line is lost from the corpus entirely.
    Texts without duplicates, including null and empty ones, are returned unchanged. A fully duplicated text becomes
    blank. Rows with the same id and text count as one document and are not deduplicated against each other.

    A near duplicate is reduced to its edited lines and then no longer matches its original. If near-duplicate removal
    runs downstream, set ``spare_copies`` and pass the same ``similarity``. A document then keeps chunks that first occur
    in a similar document, provided that the two output texts are also similar, so that only one is kept downstream.
    """
    duplicate_spans = materialize(
        find_duplicate_chunks(
            docs, fingerprint_chunks(docs, chunking), with_sources=spare_copies
        )
    )
    if spare_copies:
        duplicate_spans = materialize(
            _exclude_near_duplicate_spans(docs, duplicate_spans, similarity)
        )
    joined, result_col = join_document_results(
        docs,
        duplicate_spans.select(
            DOC_KEY, spans_to_positions(col("spans")).alias("lines")
        ),
    )
    lines_to_remove = col(result_col)["lines"]
    n_removed = coalesce(array_size(lines_to_remove), lit(0)).cast("bigint")
    return joined.withColumns(
        {"text": _remove_lines(lines_to_remove), count_as: n_removed}
    ).drop(result_col)
