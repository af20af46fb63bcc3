"""Jobs that run each operator on the full ``documents`` table of an input directory, with production settings.

Where an operator's output is large, the job returns digests of it that can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from kerbside.llm import (
    blocklist,
    byte_pairs,
    decontamination,
    jaccard_join,
    line_dedup,
    pii,
    quality_rules,
    secret_scan,
    sharding,
    text_measures,
    token_counts,
    token_files,
)
from kerbside.llm.corpus import text_or_empty
from kerbside.llm.shingles import Similarity
from kerbside.llm.tokenizing import resolve_vocabulary_path
from kerbside.session import new_scratch_path, materialize
from kerbside.sources.files import exists

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8

# Spark redacts config values from its logs when the key contains "secret".
PII_KEY_CONF = "spark.kerbside.pii.secret"
# For demo use only: anyone who knows the key can run a dictionary attack on the surrogates.
EXAMPLE_PII_KEY = "example key"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from the corpus."""
    return spark.read.parquet(f"{input_dir}/benchmark.parquet")


def build_corpus_rules(
    docs: DataFrame, input_dir: str
) -> tuple[quality_rules.Rule, ...]:
    """Return the default quality rules plus an abuse rule learned from ``docs`` and the optional ``labels`` table."""
    spark = docs.sparkSession
    labels_path = f"{input_dir}/labels.parquet"
    stems = (
        blocklist.learn_stems(docs, spark.read.parquet(labels_path))
        if exists(spark, labels_path)
        else []
    )
    return *quality_rules.DEFAULT_RULES, quality_rules.build_abuse_rule(stems)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic metrics, ``base_failed`` (too short or repetitive) and ``kept`` (all rules pass)."""
    metrics = [
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    ]
    metric_cols = {metric: metric.__name__ for metric in metrics}
    base_failed = quality_rules.TOO_SHORT.broken(
        metric_cols
    ) | quality_rules.REPEATED_PHRASES.broken(metric_cols)
    docs = read_documents(spark, input_dir)
    return quality_rules.evaluate_rules(
        docs, build_corpus_rules(docs, input_dir), metrics
    ).select("doc_id", *metric_cols.values(), base_failed.alias("base_failed"), "kept")


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_length_histogram(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, and report what a context limit of each length would retain."""
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    return token_counts.compute_length_histogram(
        token_counts.count_tokens(read_documents(spark, input_dir), tokenizer_path)
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return byte_pairs.encode_and_decode(
        read_documents(spark, input_dir), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, with a count and digest of the matched item ids."""
    return decontamination.measure_contamination(
        read_documents(spark, input_dir), read_benchmark(spark, input_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def similar_document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a 90% Jaccard threshold on three-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_documents(spark, input_dir), Similarity(words=3, percent=90)
    )


def shard_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so adding one reassigns all rows."""
    text_bytes = text_or_empty().cast("binary")
    doc_stats = read_documents(spark, input_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(materialize(doc_stats), SHARDS).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with duplicate blocks of lines removed, keeping the first occurrence."""
    deduplicated = line_dedup.remove_repeated_lines(read_documents(spark, input_dir))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def token_file_round_trip(
    spark: SparkSession,
    input_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, input_dir), folder, tokenizer_path, END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pseudonymized_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates. Set the key in ``spark.kerbside.pii.secret``."""
    key = spark.conf.get(PII_KEY_CONF, EXAMPLE_PII_KEY)
    return pii.pseudonymize(read_documents(spark, input_dir), key).select(
        "doc_id",
        "text",
        size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


JOBS = (
    quality_verdicts,
    secret_spans,
    token_length_histogram,
    byte_pair_round_trip,
    benchmark_overlap,
    similar_document_groups,
    shard_places,
    texts_without_repeats,
    token_file_round_trip,
    pseudonymized_texts,
)
