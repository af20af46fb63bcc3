"""Tests for reading and writing token files. Some tests deliberately corrupt the files."""

import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from kerbside.llm import token_files
from kerbside.llm.jobs import TOKENIZER_FILE
from kerbside.llm.seekable_frames import CorruptTokenFile, FrameReader, FrameWriter
from kerbside.llm.tokenizing import resolve_vocabulary_path
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def write_tokens(spark, rows, output_dir, end_id=2, tokens_per_file=500):
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    return token_files.write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_path, end_id, tokens_per_file
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_returns_all_rows_in_doc_id_order(spark, tmp_path, end_id):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 40)) for n in range(60))]
    output_dir = tmp_path / "tokens é 100%"
    manifest_df = write_tokens(spark, rows, output_dir, end_id)

    stored_rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )

    assert to_multiset(
        (row.doc_id, unpack_token_ids(row)) for row in stored_rows
    ) == to_multiset(
        (doc_id, [*plain.encode_with_library(text), end_id]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (n for n, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert manifest_df.count() > 10


def test_decompresses_only_requested_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    write_tokens(spark, rows, tmp_path, tokens_per_file=10**6)
    first_file = min(tmp_path.glob("*.zst"))
    content = bytearray(first_file.read_bytes())
    content[40] ^= 1
    first_file.write_bytes(content)

    selected_rows = token_files.read_token_files(
        spark, str(tmp_path), [1, 29, 777]
    ).collect()

    assert {row.doc_id: unpack_token_ids(row)[:-1] for row in selected_rows} == {
        n: plain.encode_with_library(rows[n][1]) for n in (1, 29)
    }
    with pytest.raises(PythonException, match="Frame 0"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "tokens-00000000-00000000-lost.zst").write_bytes(b"half a file")
    write_tokens(spark, [(1, "one")], tmp_path)
    with pytest.raises(FileExistsError):
        write_tokens(spark, [(2, "two")], tmp_path)
    assert [
        row.doc_id
        for row in token_files.read_token_files(spark, str(tmp_path)).collect()
    ] == [1]


@pytest.fixture
def small_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream, 2)
    for doc_id, ids in ((5, [1, 2, 3]), (None, [9] * 500), (0, [7])):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_standard_zstd_reader_returns_concatenated_token_ids(small_file):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(small_file, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [1, 2, 3, *[9] * 500, 7]
    reader = FrameReader(io.BytesIO(small_file), len(small_file))
    assert (reader.doc_ids, reader.starts.tolist(), reader.ids(2).tolist()) == (
        [5, None, 0],
        [0, 3, 503],
        [7],
    )


@pytest.mark.parametrize(
    "part", [slice(0, 0), slice(0, -1), slice(1, None), slice(-20, None)]
)
def test_rejects_truncated_file(small_file, part):
    with pytest.raises(CorruptTokenFile):
        FrameReader(io.BytesIO(small_file[part]), len(small_file[part]))
