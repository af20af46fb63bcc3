import math
import random
from fractions import Fraction

import pytest

from kerbside.llm import token_counts
from kerbside.llm.jobs import TOKENIZER_FILE
from kerbside.llm.tokenizing import resolve_vocabulary_path
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents

LENGTHS = sorted(
    [0] * 2
    + [7] * 40
    + [int(1.3 ** random.Random(n).uniform(0, 50)) for n in range(58)]
)


@pytest.fixture(scope="module")
def histogram(spark):
    return token_counts.compute_length_histogram(
        spark.createDataFrame([(n or None,) for n in LENGTHS], "n_tokens bigint")
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_counts_match_tokenizer_library(spark, name):
    counts_df = token_counts.count_tokens(
        documents(spark, EDGE_CASE_ROWS), resolve_vocabulary_path(name)
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(plain.encode_with_library(text, name)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_suffix_sums(histogram):
    def build_expected_row(length):
        tail_lengths = [other for other in LENGTHS if other >= length]
        retained_tokens = sum(min(other, length) for other in LENGTHS)
        cumulative_fraction = sum(other <= length for other in LENGTHS) / 100
        return (
            length,
            LENGTHS.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            100,
            sum(LENGTHS),
            retained_tokens,
            cumulative_fraction,
        )

    assert max(LENGTHS) > 2**16
    assert to_multiset(histogram) == to_multiset(map(build_expected_row, set(LENGTHS)))


def test_truncation_stats_support_arbitrary_context_limits(histogram):
    limits = [0, 1, 6, 7, 8, 2048, 2**15, 10**9]
    retained_tokens = {
        limit: sum(min(length, limit) for length in LENGTHS) for limit in limits
    }
    expected = (
        (
            n,
            sum(length > n for length in LENGTHS),
            retained_tokens[n],
            sum(LENGTHS) - retained_tokens[n],
        )
        for n in limits
    )
    assert to_multiset(
        token_counts.compute_truncation_stats(histogram, limits)
    ) == to_multiset(expected)


def test_quantiles_are_exact(histogram):
    probabilities = [0, 0.07, 0.5, 0.55, 0.999, 1]
    expected = {
        p: LENGTHS[max(math.ceil(Fraction(str(p)) * 100) - 1, 0)] for p in probabilities
    }
    assert (
        dict(token_counts.compute_length_quantiles(histogram, probabilities).collect())
        == expected
    )
