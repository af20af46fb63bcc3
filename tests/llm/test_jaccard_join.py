import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import explode

from kerbside.llm import jaccard_join, signature_tree
from kerbside.llm.shingles import Similarity
from tests.llm import plain
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)


def make_near_duplicate_corpus():
    """Build rows with exact and near duplicates, a long similarity chain, a shared passage and short small-vocabulary texts."""
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 220).split()
    texts = [replace_words(base_text, rng.randrange(8), seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(40)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(1, 14))) for _ in range(80)]
    texts += [
        " ".join(generate_text(4, 40).split()[:length]) for length in range(1, 41)
    ]
    return [*EDGE_CASE_ROWS, *zip(rng.sample(range(-400, 400), len(texts)), texts)]


@pytest.mark.parametrize(
    ("words", "percent", "block_shingles"),
    [(3, 90, jaccard_join.BLOCK_SHINGLES), (5, 80, 2_000), (1, 50, 3_000)],
)
def test_clusters_and_edges_match_all_pairs_reference(
    spark, words, percent, block_shingles
):
    rows = make_near_duplicate_corpus()
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), Similarity(words, percent), block_shingles
    )
    assert to_multiset(clusters_df) == to_multiset(
        plain.find_near_duplicate_groups(rows, words, percent)
    )


def test_keeps_one_row_per_cluster(spark):
    base_text = generate_text(1, 200)
    rows = [
        (7, base_text),
        (3, replace_words(base_text, 1, 1)),
        (None, base_text),
        (4, replace_words(base_text, 30, 2)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    duplicates = {(7, base_text), (None, base_text)}
    assert to_multiset(jaccard_join.drop_near_duplicates(docs_df)) == to_multiset(
        {row for row in docs_df.collect() if row[:2] not in duplicates}
    )


def test_skipping_intra_cluster_comparisons_preserves_clusters(spark):
    config = Similarity()
    rows = make_near_duplicate_corpus()[len(EDGE_CASE_ROWS) :]
    representative_ids = {
        component
        for _, _, component, _ in plain.find_near_duplicate_groups(
            rows, config.words, config.percent
        )
    }
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows), config, block_shingles=500
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        representative_ids
    )


def test_large_cluster_is_deduplicated_with_few_probes_per_document(spark, monkeypatch):
    probe_counts = []
    original_traverse = jaccard_join._traverse

    def traverse_spy(probes_df, percent):
        probe_counts.append(probes_df.select(explode("others")).count())
        return original_traverse(probes_df, percent)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    rows = [(n, replace_words(generate_text(1, 200), 1, n)) for n in range(3_000)]
    # At this block size, the near duplicates span about 100 blocks.
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows), block_shingles=6_000
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(probe_counts) < 10 * len(rows)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sketch_mismatches_stay_within_tolerance_at_similarity_threshold(percent):
    config = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for union_size in range(1, 260):
        tokens = rng.integers(-(2**63), 2**63 - 1, union_size)
        n_differing = union_size * (100 - percent) // 100
        for n_right_only in {0, n_differing // 2}:
            sketches = (
                config.sketches(subset)
                for subset in (
                    tokens[n_right_only:],
                    tokens[: union_size - n_differing + n_right_only],
                )
            )
            assert any(
                len(left)
                == len(right)
                > min(left_tolerance, right_tolerance)
                >= np.count_nonzero(left != right)
                for (left_tolerance, left), (right_tolerance, right) in product(
                    *sketches
                )
            )


@pytest.fixture(scope="module")
def block():
    rng = random.Random(3)
    token_sets = [
        set(
            rng.sample(
                range(1000 * (n % 8), 1000 * (n % 8) + 22 * (1 + n % 8)),
                20 * (1 + n % 8),
            )
        )
        for n in range(200)
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    return (
        token_sets,
        signature_tree.build_token_bitmaps(
            np.array([token for tokens in token_sets for token in tokens]), sizes
        ),
        sizes,
    )


@pytest.mark.parametrize("split", [None, 1, 70])
def test_traversal_finds_each_similar_pair_once(block, split):
    token_sets, bitmaps, sizes = block
    join_sides = (
        (np.arange(200), None) if split is None else np.split(np.arange(200), [split])
    )
    actual = [
        sorted(pair)
        for a, b in signature_tree.find_similar_pairs(bitmaps, sizes, *join_sides, 85)
        for pair in zip(a, b)
    ]
    pairs = combinations(range(200), 2) if split is None else product(*join_sides)
    assert sorted(actual) == [
        [a, b]
        for a, b in pairs
        if 100 * len(token_sets[a] & token_sets[b])
        >= 85 * len(token_sets[a] | token_sets[b])
    ]


def test_traversal_prunes_most_pairs(block, monkeypatch):
    _, bitmaps, sizes = block
    comparison_counts = []
    original_may_be_similar = signature_tree.may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "may_be_similar",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_may_be_similar(*args),
    )
    assert list(
        signature_tree.find_similar_pairs(bitmaps, sizes, np.arange(200), None, 85)
    )
    assert sum(comparison_counts) < 200 * 199 / 2 / 4
