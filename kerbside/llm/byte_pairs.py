"""Byte-level BPE using the merge ranks of a ``.tiktoken`` file, with a segment tree to select each merge."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from kerbside.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_batches,
)
from kerbside.llm.corpus import select_keyed_texts
from kerbside.llm.tokenizing import Vocabulary, WordwiseEncoder
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

# The published pre-tokenization pattern. Merges never cross the boundaries of a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

_POSITION_BITS = 32
_NO_PAIR = 1 << 62


def parse_ranks(listing: bytes) -> dict[bytes, int]:
    """Parse ``<Base64 token> <rank>`` lines into a token-to-rank mapping. The rank is also the token id."""
    lines = (line.split() for line in listing.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def apply_bpe_merges(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` by repeatedly merging the lowest-ranked adjacent pair, leftmost first, in O(n log n) time.

    Each part is identified by its start offset. The leaf at that offset packs the rank of the pair starting there
    (high bits) with the offset (low bits), so the minimum, stored at the root, is the leftmost lowest-ranked pair.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def get_merge_key(start: int) -> int:
        right_start = next_start[start]
        rank = (
            ranks.get(piece[start : next_start[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | start

    def update_tree(position: int, min_key: int) -> None:
        node = size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    tree = [_NO_PAIR] * size + [get_merge_key(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        start = tree[1] % (1 << _POSITION_BITS)
        removed_start = next_start[start]
        next_start[start] = next_start[removed_start]
        prev_start[next_start[start]] = start
        update_tree(removed_start, _NO_PAIR)
        update_tree(start, get_merge_key(start))
        if start:
            update_tree(prev_start[start], get_merge_key(prev_start[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def rank_encoder(listing: bytes) -> WordwiseEncoder:
    """Build an encoder that encodes each :data:`SPLIT_PATTERN` match separately. Special tokens are plain text."""
    ranks = parse_ranks(listing)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_word(word: str) -> list[int]:
        return [
            token
            for piece in pretokenize(word)
            for token in apply_bpe_merges(piece.encode(), ranks)
        ]

    return WordwiseEncoder(lambda words: map(encode_word, words))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize every row without a shuffle, returning ``doc_id`` and the token ``ids``.

    Null or empty text produces no ids. Null and duplicate ``doc_id`` values pass through unchanged. Letter matching
    follows the Unicode version of the ``regex`` package, which may be newer than another encoder's.
    """
    vocabulary = Vocabulary(docs.sparkSession, ranks_path)
    return _select_texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes of every row.

    A null ``ids`` array is treated as empty. An unknown token id raises an error.
    """
    vocabulary = Vocabulary(encoded.sparkSession, ranks_path)
    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    normalized = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return normalized.mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary), _DECODED_SCHEMA
    )


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Equivalent to :func:`encode` followed by :func:`decode`, but uses one Python worker per task instead of two."""
    vocabulary = Vocabulary(docs.sparkSession, ranks_path)
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary), vocabulary
        ),
        _DECODED_SCHEMA,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).select("doc_id", "text")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.built(rank_encoder)
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    decode_table = vocabulary.built(_spellings)
    for batch in split_batches(batches, "ids", size=1 << 19):
        yield batch.append_column(
            "decoded", _decode_token_ids(batch["ids"], decode_table)
        )


def _spellings(listing: bytes) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in parse_ranks(listing).items()}
    return pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
    )


def _decode_token_ids(ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    tokens = decode_table.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("Some ids are null or not in the vocabulary.")
    data, token_offsets = get_bytes_and_offsets(tokens)
    offsets = token_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())].astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
