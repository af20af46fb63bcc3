"""Word shingle sets, and signatures that are guaranteed to collide for any two similar sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    sorted_distinct,
)
from kerbside.llm.corpus import DOC_KEY_FIELD, select_keyed_texts
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

# Odd multipliers for mixing the bits of a 64-bit hash.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Similarity:
    """Shingle width (``words``) and minimum Jaccard similarity (``percent``) for two texts to count as similar.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the width is one shingle, and
    a text with no words has none and matches nothing. Each shingle is represented by a 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles]
        for offset in range(1, width):
            hashes = (
                hashes ^ (hashes >> np.uint64(31))
            ) * _MIX_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        return sorted_distinct(hashes.view(np.int64))

    def max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def sketches(self, shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Hash-partition a set and return its sketches as ``(tolerance, signatures)``, with one signature per part.

        The tolerance is the number of parts in which a similar set may differ. Each differing shingle changes one part,
        and there are over 1.5 times as many parts as can change (Arasu et al., *Efficient Exact Set-Similarity Joins*,
        2006). The smaller set of a pair determines the part count, a power of two, so a set gets one sketch for each
        part count that it or a smaller match could require.
        """
        size = len(shingles)
        if not size:
            return []
        min_match_size = -(-size * self.percent // 100)
        sketches = []
        for bits in range(self._part_bits(min_match_size), self._part_bits(size) + 1):
            n_parts = 1 << bits
            signatures = (
                np.arange(n_parts, 2 * n_parts, dtype=np.uint64) * _GOLDEN_RATIO_64
            ).view(np.int64)
            np.add.at(signatures, (shingles >> 32) & (n_parts - 1), shingles)
            sketches.append(
                (min(self.max_difference(size), (2 * n_parts - 1) // 3), signatures)
            )
        return sketches

    def _part_bits(self, size: int) -> int:
        return (3 * self.max_difference(size) // 2).bit_length()


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(array) for array in arrays]),
        np.concatenate([np.empty(0, np.int64), *arrays]),
    )


def profile_documents(docs_df: DataFrame, config: Similarity) -> DataFrame:
    """Compute the size, 128-bit ``fingerprint`` and ``sketches`` of each row's shingle set."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [config.shingles(text) for text in batch["text"].to_pylist()]
            doc_sketches = [config.sketches(shingles) for shingles in shingle_sets]
            flattened = [sketch for sketches in doc_sketches for sketch in sketches]
            fields = [
                pa.array([tol for tol, _ in flattened], pa.int32()),
                _to_int64_list_array([sigs for _, sigs in flattened]),
            ]
            sketches = pa.StructArray.from_arrays(fields, ["tolerance", "signatures"])
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "fingerprint",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column(
                    "sketches",
                    to_list_array(
                        lengths_to_offsets([len(row) for row in doc_sketches]), sketches
                    ),
                )
            )

    schema = (
        f"{DOC_KEY_FIELD}, doc_id bigint, n_shingles bigint, fingerprint binary, "
        "sketches array<struct<tolerance: int, signatures: array<bigint>>>"
    )
    return (
        select_keyed_texts(docs_df)
        .withColumn("text", col("text").cast("binary"))
        .mapInArrow(profile_batches, schema)
    )


def with_shingles(df: DataFrame, config: Similarity) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with its shingle set, ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [config.shingles(text) for text in batch["text"].to_pylist()]
            yield batch.drop_columns("text").append_column(
                "shingles", _to_int64_list_array(shingle_sets)
            )

    schema = f"{df.drop('text').schema.toDDL()}, shingles array<bigint>"
    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        shingle_batches, schema
    )
