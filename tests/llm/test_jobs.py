"""End-to-end job tests on the sample tables, an edge-case table and an empty table."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import jobs
from kerbside.llm.__main__ import main
from kerbside.llm.jobs import JOBS
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, read_texts, write_corpus
from tests.support import run_concurrently

NATIVE_JOBS = [
    jobs.quality_verdicts,
    jobs.benchmark_overlap,
    jobs.shard_places,
    jobs.pseudonymized_texts,
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["given", "odd"])
def folder(request, small_tables, tmp_path_factory):
    if request.param == "given":
        return small_tables
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, [(1, "ha ha"), (None, None)]
    )


@pytest.fixture(scope="module")
def rows(folder):
    return read_texts(folder)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    futures = run_concurrently(lambda job: job(spark, folder).collect(), JOBS)
    return lambda job: futures[job].result()


def test_quality_verdicts(rows, result_of):
    metrics = [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows]
    verdicts = result_of(jobs.quality_verdicts)
    assert to_multiset(row[:-1] for row in verdicts) == to_multiset(
        (*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in metrics
    )
    assert not any(row.kept and row.base_failed for row in verdicts) and any(
        row.kept for row in verdicts
    )


def test_secret_spans(rows, result_of):
    def build_expected_row(doc_id, text):
        spans = plain.find_base_secrets(text)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256_hex(serialized),
            serialized,
        )

    assert to_multiset(result_of(jobs.secret_spans)) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_token_length_histogram(rows, result_of):
    histogram = {
        row.n_tokens: row.n_documents for row in result_of(jobs.token_length_histogram)
    }
    assert histogram == Counter(
        len(plain.encode_with_library(text)) for _, text in rows
    )


def test_byte_pair_round_trip(rows, result_of):
    encoded = [
        (doc_id, plain.rank_encoding().encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    expected = (
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    )
    assert to_multiset(result_of(jobs.byte_pair_round_trip)) == to_multiset(expected)


def test_benchmark_overlap(folder, rows, result_of):
    hits = plain.find_contamination(rows, read_texts(folder, "benchmark"))
    expected = (
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in hits
    )
    assert to_multiset(
        row[:-1] for row in result_of(jobs.benchmark_overlap)
    ) == to_multiset(expected)


def test_similar_document_groups(rows, result_of):
    assert to_multiset(result_of(jobs.similar_document_groups)) == to_multiset(
        plain.find_near_duplicate_groups(rows, 3, 90)
    )


def test_shard_assignments(rows, result_of):
    assignments = result_of(jobs.shard_places)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = (
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )
    assert to_multiset(
        (*row[:4], row.grown_shard) for row in assignments
    ) == to_multiset(expected)
    assert sorted((row.slot, row.shard) for row in assignments) == [
        divmod(position, 8) for position in range(len(rows))
    ]


def test_texts_without_repeats(rows, result_of):
    def count_lines(texts):
        return Counter(
            line for text in texts for line in (text or "").split("\n") if line.strip()
        )

    before = count_lines(text for _, text in rows)
    after = count_lines(row.text for row in result_of(jobs.texts_without_repeats))
    assert set(after) == set(before) and after <= before


def test_token_file_round_trip(rows, result_of):
    stored_rows = sorted(
        result_of(jobs.token_file_round_trip), key=lambda row: row.start
    )
    encoded = [
        (doc_id, np.array([*plain.encode_with_library(text), 2], "<u4"))
        for doc_id, text in rows
    ]
    expected = ((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert (
        non_null_ids := [row.doc_id for row in stored_rows if row.doc_id is not None]
    ) == sorted(non_null_ids)


def test_pseudonymized_texts(rows, result_of):
    pii_pattern = r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    output_rows = result_of(jobs.pseudonymized_texts)
    before, after = (
        [
            value
            for _, text, *_ in table
            for value in re.findall(pii_pattern, text or "")
        ]
        for table in (rows, output_rows)
    )
    assert sorted(Counter(before).values()) == sorted(
        Counter(after).values()
    ) and not set(before) & set(after)
    assert to_multiset(
        (n, text and re.sub(pii_pattern, "", text)) for n, text, *_ in output_rows
    ) == to_multiset((n, text and re.sub(pii_pattern, "", text)) for n, text in rows)


def test_empty_table_returns_empty_results(spark, tmp_path):
    folder = write_corpus(tmp_path, [])
    futures = run_concurrently(lambda job: job(spark, folder).collect(), JOBS)
    assert {job.__name__: future.result() for job, future in futures.items()} == {
        job.__name__: [] for job in JOBS
    }


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_jobs_avoid_python_udfs_and_cross_joins(
    spark, small_tables, monkeypatch, job
):
    dataframe_cls, dfs = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: dfs.append(df) or original_checkpoint(df),
    )
    dfs.append(job(spark, small_tables))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plans)


def test_cli_writes_result_to_parquet(spark, small_tables, tmp_path):
    main(
        ["secret_spans", "--input", small_tables, "--save-as", str(tmp_path / "spans")]
    )
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(
        read_texts(small_tables)
    )
