"""Write and read a tokenized corpus as files that support random access by document.

A store is a directory of token files (see :mod:`kerbside.llm.seekable_frames`) and a Parquet ``manifest`` listing them.
Each task attempt uses unique file names, and the manifest is written last, from the attempts that Spark accepted, so
orphaned files from a lost executor are never read. The directory must be accessible through ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit
from tokenizers import Tokenizer

from kerbside.llm.batches import split_batches
from kerbside.llm.corpus import DOC_KEY, select_keyed_texts
from kerbside.llm.seekable_frames import FrameReader, FrameWriter
from kerbside.llm.tokenizing import Encoder, Vocabulary, library_encoder
from kerbside.operators.rows import get_shuffle_partitions
from kerbside.session import materialize, register_module_by_value
from kerbside.sources.files import exists, qualify_path

register_module_by_value(__name__)

TOKENS_PER_FILE = 1 << 28
DOCUMENTS_PER_FILE = 1 << 19

_TOKENS_PER_BATCH = 1 << 20
_READ_AHEAD_BYTES = 1 << 22
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Encode every row by a ``tokenizer.json``, append ``end_id``, and store the rows in document order.

    A null or empty text is stored as the end id alone. Repeated rows are all stored, and those without an id come last.
    A file is closed once it has ``tokens_per_file`` ids; no document is split. The folder must not hold a store yet.
    Returns the manifest: ``file``, its range of ids, its counts, and ``start``, the number of ids in the files before.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a store of token files.")
    vocabulary = Vocabulary(spark, tokenizer_path)
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )
    store_uri = qualify_path(spark, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(
            batches, vocabulary.built(library_encoder), eos_id
        )
        filesystem, root = fs.FileSystem.from_uri(store_uri)
        for file_index, first_doc in enumerate(documents):
            # File names sort in document order because the data is range-partitioned.
            file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:08d}-{uuid.uuid4().hex}.zst"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, id_bytes)
                _write_documents(writer, chain([first_doc], documents), tokens_per_file)
            yield _build_manifest_row(file_name, writer)

    sort_cols = [asc_nulls_last("doc_id"), col(DOC_KEY)["hash"]]
    sorted_df = (
        select_keyed_texts(docs_df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df.withColumn("start", token_offset).write.parquet(f"{store_dir}/manifest")
    return read_manifest(spark, store_dir)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches):
        encoded = encoder(batch["text"])
        ends = encoded.offsets.to_numpy()[1:]
        ids_with_eos = np.insert(encoded.values.to_numpy(), ends, eos_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, ends + np.arange(1, len(ends) + 1)),
        )


def _write_documents(
    writer: FrameWriter,
    documents: Iterator[tuple[int | None, np.ndarray]],
    token_limit: int,
) -> None:
    for doc_id, ids in documents:
        writer.add(doc_id, ids)
        if writer.n_tokens >= token_limit or len(writer.doc_ids) >= DOCUMENTS_PER_FILE:
            break
    writer.finish()


def _build_manifest_row(file_name: str, writer: FrameWriter) -> pa.RecordBatch:
    non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None]
    stats = {
        "first_doc_id": min(non_null_ids, default=None),
        "last_doc_id": max(non_null_ids, default=None),
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
    }
    return pa.record_batch(
        {"file": [file_name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store's manifest, as returned by :func:`write_token_files`."""
    return spark.read.parquet(f"{store_dir}/manifest")


def read_token_files(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or just ``doc_ids``, opening and decompressing only the files and frames needed.

    Each row has ``doc_id``, ``start`` (its token offset in the store), ``n_tokens``, and its token ``ids`` packed as
    little-endian unsigned 32-bit integers. A frame checksum mismatch fails the job.
    """
    store_uri = qualify_path(spark, store_dir)
    manifest_df = read_manifest(spark, store_dir)
    id_filter = None if doc_ids is None else frozenset(doc_ids)
    if id_filter is not None:
        id_array = lit(sorted(id_filter)).cast("array<bigint>")
        manifest_df = manifest_df.filter(
            F.exists(
                id_array, lambda x: x.between(col("first_doc_id"), col("last_doc_id"))
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(store_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                stream = (
                    io.BufferedReader(file, _READ_AHEAD_BYTES)
                    if id_filter is None
                    else file
                )
                yield from _read_document_batches(
                    FrameReader(stream, file.size()), entry["start"], id_filter
                )

    files_df = manifest_df.select("file", "start").repartition(
        get_shuffle_partitions(manifest_df)
    )
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_document_batches(
    reader: FrameReader, start: int, id_filter: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    selected_indices = (
        i
        for i, doc_id in enumerate(reader.doc_ids)
        if id_filter is None or doc_id in id_filter
    )
    for _, group in groupby(
        selected_indices, key=lambda i: reader.starts[i] // _TOKENS_PER_BATCH
    ):
        batch_indices = list(group)
        documents = [reader.ids(i) for i in batch_indices]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [reader.doc_ids[i] for i in batch_indices], pa.int64()
                ),
                "start": start + reader.starts[batch_indices],
                "n_tokens": pa.array(map(len, documents), pa.int64()),
                "ids": pa.array(
                    [ids.astype("<u4").tobytes() for ids in documents], pa.binary()
                ),
            }
        )
