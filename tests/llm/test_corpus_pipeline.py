import hashlib

import pytest

import corpus_pipeline
from kerbside.llm.jobs import read_documents
from tests.llm import plain
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import run_concurrently

ARTICLE = generate_text(1, 600, 60)
FOOTER = generate_text(2, 60, 12)
QUESTION = generate_text(3, 20)
ROWS = [
    (1, ARTICLE),
    (2, generate_text(4, 80).upper()),
    (3, ARTICLE),
    (4, replace_words(ARTICLE, 2, 1)),
    (5, f"{generate_text(5, 70)}\n{FOOTER}"),
    (6, f"{generate_text(6, 70)}\n{FOOTER}"),
    (7, f"{generate_text(7, 70)} {QUESTION}"),
    (8, FOOTER),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, [(1, QUESTION)])


def test_pipeline_applies_all_stages(spark, folder):
    retained_rows = [
        ROWS[0],
        ROWS[4],
        (6, generate_text(6, 70)),
        *{row for row in EDGE_CASE_ROWS if row[0] in (906, None, 2**63 - 1) and row[1]},
    ]
    encoded = (
        (n, plain.rank_encoding().encode_ordinary(text), hashlib.sha256(text.encode()))
        for n, text in retained_rows
    )
    expected = (
        (doc_id, len(ids), ids, digest.hexdigest()) for doc_id, ids, digest in encoded
    )
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(expected)


def test_shared_passage_is_encoded_once_below_near_duplicate_threshold(spark, tmp_path):
    first_text = f"{ARTICLE}\n{generate_text(8, 120, 60)}"
    suffix = generate_text(9, 120, 60)
    rows = [(1, first_text), (2, f"{ARTICLE}\n{suffix}")]
    a, b = (plain.shingles(text, 5) for _, text in rows)
    assert 0.69 < len(a & b) / len(a | b) < 0.72
    expected = [
        (n, plain.rank_encoding().encode_ordinary(text))
        for n, text in [(1, first_text), (2, suffix)]
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).select("doc_id", "ids")
    ) == to_multiset(expected)


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, folder):
    docs_df = read_documents(spark, folder)
    stages = dict(corpus_pipeline.PIPELINE_STAGES[:-1])
    for name, future in run_concurrently(
        lambda name: stages[name](spark, docs_df, folder), stages
    ).items():
        assert future.result().dtypes == docs_df.dtypes, name
        rows = future.result().collect()
        assert 0 < len(rows) < len(ROWS), name
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "extra"
        }, name
        assert all(row.n_chars == (len(row.text or "") or None) for row in rows), name


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
