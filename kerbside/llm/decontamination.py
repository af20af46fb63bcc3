"""Detect benchmark contamination by searching a positional index of the corpus for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kerbside.functions.evaluation import bind_value
from kerbside.llm.corpus import (
    DOC_KEY,
    spans_to_positions,
    filter_documents,
    indices,
    select_keyed_texts,
    text_or_empty,
)
from kerbside.llm.positional_index import (
    WORD_PATTERN,
    build_index,
    find_phrases,
    tokenize_words,
)
from kerbside.operators.rows import salted_join
from kerbside.session import materialize, scratch_dir

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` (as a string) and ``words`` for each item's distinct sliding windows of ``width`` words.

    A non-empty item shorter than ``width`` produces a single window.
    """

    def build_windows(words: Column) -> Column:
        n_windows = when(size(words) > 0, greatest(size(words) - (width - 1), lit(1)))
        return transform(
            indices(n_windows), lambda start: F.slice(words, start + 1, width)
        )

    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return items.select(
        "item_id",
        explode(bind_value(tokenize_words(col("text")), build_windows)).alias("words"),
    ).distinct()


def _match_windows(
    docs: DataFrame, windows: DataFrame, slop: int, postings: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct window phrases and their matches, building a temporary index if ``postings`` is None."""
    phrases = materialize(
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    if postings is not None:
        return phrases, materialize(find_phrases(postings, docs, phrases, slop))
    with scratch_dir(docs.sparkSession, "postings") as temp_dir:
        return phrases, materialize(
            find_phrases(build_index(docs, f"{temp_dir}/index"), docs, phrases, slop)
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = SLOP,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Measure each row's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact window matches), ``item_ids`` (the items those
    windows belong to, sorted as strings) and ``n_near`` (proximity matches, where all words of a window occur but some
    are shifted right by up to ``slop`` positions). Pass ``postings`` to reuse an existing index of the documents.

    Null text in either table is treated as empty. Item ids are deduplicated; an item with a null id counts towards
    ``n_hit`` but is omitted from ``item_ids``. Each row is scored on its own text, even with a null or duplicate id.
    """
    windows = materialize(build_benchmark_windows(benchmark, width))
    phrases, matches = _match_windows(docs, windows, slop, postings)
    hit_counts = matches.groupBy(DOC_KEY).agg(
        size(
            spans_to_positions(
                collect_set(when(col("exact"), struct("start", "length")))
            )
        ).alias("n_hit"),
        count_if(~col("exact")).alias("n_near"),
    )
    phrase_items = windows.join(phrases, "words").select("phrase_id", "item_id")
    matched_items = salted_join(
        matches.filter("exact").select(DOC_KEY, "phrase_id").distinct(),
        phrase_items,
        ["phrase_id"],
    )
    items_by_doc = matched_items.groupBy(DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = select_keyed_texts(docs).select(
        DOC_KEY, "doc_id", regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    )
    return word_counts.join(
        hit_counts.join(items_by_doc, DOC_KEY, "left"), DOC_KEY, "left"
    ).select(
        "doc_id",
        col("n_words").cast("bigint"),
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        coalesce("n_near", lit(0)).alias("n_near"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`measure_contamination` would report ``n_hit == 0``."""
    _, matches = _match_windows(
        docs, build_benchmark_windows(benchmark, width), 0, postings
    )
    return filter_documents(
        docs, materialize(matches.select(DOC_KEY).distinct()), keep_listed=False
    )
