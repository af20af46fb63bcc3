"""An inverted index of byte trigrams, and translation of regular expressions into Boolean trigram queries.

Based on Cox (*Regular Expression Matching with a Trigram Index*, 2012). The index is partitioned by document: each row
is a segment containing a batch of documents and their posting lists. Building and searching therefore need no shuffle,
frequent trigrams do not become hot keys, and the index can be stored as a table and reused for new patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    lit,
    try_element_at,
)

from kerbside.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    split_batches,
    mark_run_starts,
    sorted_distinct,
)
from kerbside.llm.corpus import select_keyed_texts
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

INDEX_SCHEMA = "documents array<struct<doc_id: bigint, text: string>>, postings map<int, array<smallint>>"

# A 24-bit trigram and an 8-bit document index within the segment are packed into 32 bits.
SEGMENT_DOCUMENTS = 256
SEGMENT_BYTES = 1 << 20

# Subpatterns that match more than this many literal strings are not expanded.
_MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches every text when empty."""

    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: tuple[Query, ...]


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build segments of ``documents``, with ``postings`` mapping trigrams to array indices. Ignores ASCII case."""
    return (
        select_keyed_texts(docs_df)
        .select("doc_id", "text")
        .mapInArrow(_build_segments, INDEX_SCHEMA)
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in split_batches(
        batches, size=SEGMENT_BYTES, max_rows=SEGMENT_DOCUMENTS
    ):
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(segment["text"]))
        doc_indices = np.repeat(
            np.arange(segment.num_rows, dtype=np.uint8), np.diff(offsets)
        )
        # Process oversized texts in overlapping chunks so that no trigram is lost at a boundary.
        chunks = (
            slice(start, start + SEGMENT_BYTES + 2)
            for start in range(0, len(data) + 1, SEGMENT_BYTES)
        )
        pairs = sorted_distinct(
            np.concatenate(
                [_build_postings(data[chunk], doc_indices[chunk]) for chunk in chunks]
            )
        )
        trigrams = (pairs >> 8).astype(np.int32)
        run_starts = np.flatnonzero(mark_run_starts(trigrams))
        posting_lists = to_list_array(
            np.append(run_starts, len(pairs)), (pairs & 0xFF).astype(np.int16)
        )
        yield pa.record_batch(
            {
                "documents": to_list_array(
                    np.array([0, segment.num_rows]), segment.to_struct_array()
                ),
                "postings": pa.MapArray.from_arrays(
                    [0, len(run_starts)], trigrams[run_starts], posting_lists
                ),
            }
        )


def _build_postings(data: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    data_u32 = data.astype(np.uint32)
    pairs = (
        data_u32[:-2] << 24 | data_u32[1:-1] << 16 | data_u32[2:] << 8 | doc_indices[2:]
    )
    return sorted_distinct(pairs[doc_indices[:-2] == doc_indices[2:]])


def evaluate_query(query: Query, postings: Column) -> Column:
    """Return the indices of the matching documents in a segment. The query must not be :data:`MATCH_ALL`."""
    if isinstance(query, bytes):
        posting_list = try_element_at(postings, lit(int.from_bytes(query)))
        return coalesce(posting_list, array().cast("array<smallint>"))
    combine = array_intersect if isinstance(query, AllOf) else array_union
    return reduce(combine, (evaluate_query(part, postings) for part in query.parts))


def build_trigram_query(pattern: str) -> Query:
    """Build a prefilter query with no false negatives for the pattern, compiled with ``re.ASCII``.

    Returns :data:`MATCH_ALL` if the pattern has no required trigrams.
    """
    return _build_sequence_query(syntax.parse(pattern, re.ASCII))


def _all_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else parts[0] if len(parts) == 1 else AnyOf(parts)
    )


def _build_literals_query(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Expand the longest possible runs of nodes into literals and combine the runs' trigram queries with AND."""
    clauses, run_literals = [], {b""}
    for node in nodes:
        expansions = _spellings(node)
        if extended := _concat_expansions(run_literals, expansions):
            run_literals = extended
        else:
            clauses += [
                _build_literals_query(run_literals),
                MATCH_ALL if expansions else _build_inner_query(node),
            ]
            run_literals = expansions or {b""}
    return _all_of([*clauses, _build_literals_query(run_literals)])


def _build_inner_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _build_sequence_query(body)
        case syntax.BRANCH, (_, alternatives):
            return _any_of(map(_build_sequence_query, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            body,
        ):
            return _build_sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _spellings(node: tuple) -> set[bytes] | None:
    """Return all literals a node can match, lowercased, or None if there are too many or they are unknown."""
    match node:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
            return _union_expansions(
                [_spellings((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _union_expansions([_spellings(member) for member in members])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _expand_sequence(body)
        case syntax.BRANCH, (_, alternatives):
            return _union_expansions(
                [_expand_sequence(alternative) for alternative in alternatives]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= _MAX_EXPANSIONS
        ):
            return _union_expansions(
                [
                    _expand_sequence(list(body) * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_expansions, map(_spellings, nodes), {b""})


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: list[set[bytes] | None]) -> set[bytes] | None:
    if None in alternatives:
        return None
    merged = set().union(*alternatives)
    return merged if len(merged) <= _MAX_EXPANSIONS else None
