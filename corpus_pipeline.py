"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, whatever their names. Empty input produces empty output, and nulls in columns other than
``text`` have no effect. See :mod:`kerbside.llm` for how null and duplicate ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, when

from kerbside.functions.evaluation import evaluate_once
from kerbside.llm import (
    byte_pairs,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_rules,
)
from kerbside.llm.corpus import get_unused_column_name
from kerbside.llm.jobs import (
    RANKS_FILE,
    build_corpus_rules,
    read_benchmark,
    read_documents,
)
from kerbside.llm.shingles import Similarity
from kerbside.llm.text_measures import WORD_PATTERN
from kerbside.llm.tokenizing import resolve_vocabulary_path
from kerbside.session import new_scratch_path, scratch_dir

NEAR_DUPLICATES = Similarity(words=5, percent=80)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality_rules.drop_rejected(docs, build_corpus_rules(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate blocks of lines, and drop any document that has no words left as a result.

    Exact and near duplicates that the next stage is guaranteed to match are left intact, since it could not match them
    once their shared lines were removed. ``n_chars``, if present, is recomputed for modified texts.
    """
    removed_count_col = get_unused_column_name(docs, "removed")
    cleaned = line_dedup.remove_repeated_lines(
        docs, count_as=removed_count_col, spare_copies=True, similarity=NEAR_DUPLICATES
    )
    cleaned = cleaned.withColumn("text", evaluate_once(col("text")))
    is_modified = col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return cleaned.filter(~is_modified | col("text").rlike(WORD_PATTERN)).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, NEAR_DUPLICATES)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and a SHA-256 digest of the decoded bytes."""
    return byte_pairs.encode_and_decode(
        docs, resolve_vocabulary_path(RANKS_FILE)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("byte_pair_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared storage.

    If an executor is lost, only its tasks in the current stage are recomputed. Only the final output is retained.
    """
    docs = read_documents(spark, sf_dir)
    with scratch_dir(spark, "corpus-stages") as scratch:
        output_dirs = [
            *(f"{scratch}/{name}" for name, _ in PIPELINE_STAGES[:-1]),
            new_scratch_path(spark, "corpus"),
        ]
        for (_, stage), output_dir in zip(PIPELINE_STAGES, output_dirs):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
            docs = spark.read.parquet(output_dir)
    return docs
