"""Broadcast vocabularies to executors, and encode texts with a cache so frequent words are tokenized only once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from string import ascii_letters, punctuation
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from kerbside.llm.batches import to_list_array, get_bytes_and_offsets
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

T = TypeVar("T")
Encoder = Callable[[pa.Array], pa.ListArray]

MAX_VOCABULARY_BYTES = 64 << 20
CACHE_BYTES = 96 << 20

_CACHE_ENTRY_BYTES = 160
# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A vocabulary file on the driver, broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary; the limit is {MAX_VOCABULARY_BYTES} bytes."
            )
        self._shared = spark.sparkContext.broadcast((Path(path).read_bytes(), {}))

    def built(self, factory: Callable[[bytes], T]) -> T:
        """Apply ``factory`` to the file. Each Python worker caches the result with the broadcast for later tasks."""
        content, cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(content)
        return cache[factory.__name__]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


class WordwiseEncoder:
    """Encodes texts word by word, caching each word's token ids in at most :data:`CACHE_BYTES` of memory.

    Texts are split before a space followed by a visible character, between a letter and a punctuation mark, and between
    a sentence-ending newline and the next word. The byte-level BPE pre-tokenizer always splits at these boundaries, so
    the ids match those from encoding the whole text. Texts are never split in or just before any of ``special_tokens``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        special_tokens: Sequence[str] = (),
    ) -> None:
        self._encode_words = encode_words
        self._opens_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in special_tokens)
        )
        self._ends_word = _build_byte_mask(
            f"{punctuation}\n".encode()
        ) & ~_build_byte_mask("".join(special_tokens).encode())
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        can_start_word = self._opens_word[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
        is_boundary[offsets - 1] = (
            False  # The byte after a text's last byte belongs to another text.
        )
        is_boundary[1:-1] |= (
            _build_byte_mask(ascii_letters.encode())[data[:-1]]
            & self._ends_word[data[1:]]
        )
        is_boundary[2:-1] |= (
            (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & can_start_word[2:]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, byte_offsets = get_bytes_and_offsets(packed.take(dict_encoded.indices))
        return to_list_array(
            byte_offsets[np.searchsorted(starts, offsets)] // 4, ids.view(np.int32)
        )

    def _packed_ids(self, words: list[str]) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_words([words[i] for i in cache_misses])
        ):
            packed[i] = self._known[words[i]] = array("i", ids).tobytes()
            self._known_bytes += _CACHE_ENTRY_BYTES + len(words[i]) + len(packed[i])
        return pa.array(packed, pa.large_binary())


def library_encoder(definition: bytes) -> Encoder:
    """Encodes by a ``tokenizer.json``, with nothing cut, padded or added; word by word where that gives the same."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_at_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or {" ", "\n"} & set(token.content)
            for token in added_tokens
        )
    )
    if splits_at_words:
        return WordwiseEncoder(encode, [token.content for token in added_tokens])
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))
