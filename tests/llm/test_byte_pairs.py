from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kerbside.llm import byte_pairs, tokenizing
from kerbside.llm.jobs import RANKS_FILE, TOKENIZER_FILE
from kerbside.llm.tokenizing import resolve_vocabulary_path
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0  　\x00aé漢🚇1²'!<",
    ".\n",
    "'s",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def encoders():
    ranks_bytes, tokenizer_bytes = (
        Path(resolve_vocabulary_path(name)).read_bytes()
        for name in (RANKS_FILE, TOKENIZER_FILE)
    )
    return byte_pairs.rank_encoder(ranks_bytes), tokenizing.library_encoder(
        tokenizer_bytes
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks_path = resolve_vocabulary_path(name)
    decoded = byte_pairs.decode(
        byte_pairs.encode(documents(spark, EDGE_CASE_ROWS), ranks_path), ranks_path
    )
    expected = (
        (
            doc_id,
            plain.rank_encoding(name).encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(decoded)
        == to_multiset(
            byte_pairs.encode_and_decode(documents(spark, EDGE_CASE_ROWS), ranks_path)
        )
        == to_multiset(expected)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    rank_ids, library_ids = (
        encoder(pa.array(["cut off", *texts])[1:]).to_pylist() for encoder in encoders
    )
    assert rank_ids == [plain.rank_encoding().encode_ordinary(text) for text in texts]
    assert library_ids == [plain.encode_with_library(text) for text in texts]


def test_merges_leftmost_pair_first_on_rank_tie():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aaaa": 4}
    assert byte_pairs.apply_bpe_merges(b"aaa", ranks) == [2, 0]
    assert byte_pairs.apply_bpe_merges(b"aaaaaaab", ranks) == [4, 2, 3]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 400)
    cache_misses = []
    encoder = tokenizing.WordwiseEncoder(
        lambda words: cache_misses.extend(words) or [[len(word)] for word in words]
    )
    texts = ["a bb", "a bb bb", "a ccc", "a"]
    assert [encoder(pa.array([text])).to_pylist() for text in texts] == [
        [[1, 3]],
        [[1, 3, 3]],
        [[1, 4]],
        [[1]],
    ]
    assert cache_misses == ["a", " bb", " ccc", "a"]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    def decode_ids(ids):
        return byte_pairs.decode(
            spark.createDataFrame([(1, ids)], "doc_id int, ids array<int>"),
            resolve_vocabulary_path(RANKS_FILE),
        )

    assert decode_ids(None).first().decoded == b""
    with pytest.raises(PythonException):
        decode_ids([10**6]).collect()


def test_oversized_vocabulary_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_VOCABULARY_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        tokenizing.Vocabulary(spark, resolve_vocabulary_path(RANKS_FILE))
