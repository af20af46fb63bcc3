"""Readers for tables and individual files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import TypeVar
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    replace,
    struct,
    substr,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from kerbside.session import materialize

log = logging.getLogger(__name__)

T = TypeVar("T")

# Options that let text formats round-trip losslessly.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false", "timeZone": "UTC"},
}
# Spark error classes raised for a missing table or corrupt files.
_READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read a table in any format that the cluster has a connector for."""
    return configure_reader(spark.read, file_format).load(path, schema=schema)


def configure_reader(reader: T, file_format: str) -> T:
    """Configure a batch or streaming reader for a file format."""
    reader = reader.format(file_format).options(**FORMAT_OPTIONS.get(file_format, {}))
    # Without a distinct null sentinel, the CSV reader also parses quoted empty strings as null.
    return reader.option("nullValue", "\0") if file_format == "csv" else reader


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str = ";"
) -> DataFrame:
    """Read CSV files of any size in parallel splits, using a known schema.

    A line that does not match the schema has its text in ``raw`` and a reason in ``error``.
    """
    lines_df = spark.read.csv(
        path,
        f"{schema}, raw string",
        sep=separator,
        header=True,
        escape='"',
        columnNameOfCorruptRecord="raw",
    )
    # The parser only validates the columns that a query references, so reference them all to prevent column pruning.
    line_struct = explode(array(struct("*"))).alias("line")
    is_malformed = col("line.raw").isNotNull() & col("line").isNotNull()
    return lines_df.select(line_struct).select(
        "line.*", when(is_malformed, "Line does not fit the schema").alias("error")
    )


def read_blobs(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read files matching a glob into one row each, with ``address``, ``saved_at`` and ``content``."""
    blobs_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(folder)
    )
    return blobs_df.select(
        col("path").alias("address"),
        col("modificationTime").alias("saved_at"),
        "content",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of data files currently under a path without opening them."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return listing_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def read_loose_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under a directory, or only ``names``, as relative ``file_name``, ``file_size_bytes`` and ``content``."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    root = file_system.makeQualified(hadoop_path)
    paths = (
        [root.toString()]
        if names is None
        else [f"{root.toString()}/{name}" for name in names]
    )
    blobs_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(map(literal_path, paths)))
    )
    relative_path = substr("path", lit(len(root.toString()) + 2))
    non_empty_files_df = blobs_df.select(
        relative_path.alias("file_name"),
        col("length").alias("file_size_bytes"),
        "content",
    )
    # Spark lists empty files but returns no rows for them. Find them once with an anti join, without broadcasting names.
    prefix_length = len(root.toUri().getPath()) + 1
    file_names = pa.array(
        [unquote(urlsplit(uri).path)[prefix_length:] for uri in blobs_df.inputFiles()],
        pa.string(),
    )
    all_files_df = spark.createDataFrame(pa.table({"file_name": file_names}))
    empty_files_df = materialize(
        all_files_df.join(
            non_empty_files_df.select("file_name").hint("merge"),
            "file_name",
            "left_anti",
        )
    )
    return non_empty_files_df.unionByName(
        empty_files_df.withColumns({"file_size_bytes": lit(0), "content": lit(b"")})
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI. A path without a scheme uses Spark's default file system, which may not be local."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_file_path(uri: Column) -> Column:
    """Decode a percent-encoded file path from the ``_metadata`` column."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def if_readable(table: str, work: Callable[[], T]) -> T | None:
    """Return the result of ``work``, or log a warning and return None if the table is missing or corrupt."""
    try:
        return work()
    except (PySparkException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            raise
        log.warning(
            "The table %s cannot be read: %s", table, str(error).splitlines()[0]
        )
        return None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether there are any files under a path other than markers and checksums."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    listing = file_system.listFiles(hadoop_path, True)
    while listing.hasNext():
        if not listing.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a marker or other small file from the driver, avoiding the overhead of a Spark job."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file on the driver, or return None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_small_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON object, or return None if the file is missing or was truncated by an interrupted write."""
    try:
        return json.loads(read_small_file(spark, path) or b"null")
    except ValueError:
        return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, which must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"{path} cannot be moved to {target}.")


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file of any size, within or across file systems."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    # PySpark has no file system API, so use Hadoop's through the JVM gateway.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
