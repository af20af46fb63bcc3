"""Data lake abstractions for reading job inputs and writing job outputs.

A lake is a root directory with one subdirectory per purpose: ``landing``, ``trusted`` and ``exploitation`` for the
three zones, ``quarantine`` for rejected records, ``audit`` for logs and ``control`` for checkpoints and ledgers. All
writes are idempotent, so retries do not duplicate rows. Each table is assumed to have a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbside.operators.rows import (
    last_per_key,
    prefilter_by_keys,
    repartition_for_write,
)
from kerbside.schemas import INPUT_TABLES, column_names
from kerbside.session import run_concurrently, new_scratch_path, materialize, tuned
from kerbside.sources import files

log = logging.getLogger(__name__)

INPUT_FORMAT_SETTING = "spark.kerbside.input.format"

_FILE_SCHEMA = "path string, length bigint, modified bigint"

# Each task keeps one file open per output partition and only falls back to sorting once it reaches this limit.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class Source:
    """An input table or topic, read in full, by file or as a stream, and optionally filtered to ``feeds``."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    feeds: Sequence[str] = ()

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the configured feeds, if any."""
        return df.filter(col("feed").isin(*self.feeds)) if self.feeds else df

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or only the given ``paths``."""
        if paths is not None and not paths:
            return create_empty_df(self.spark, self.schema)
        reader = files.configure_reader(self.spark.read, self.file_format).schema(
            self.schema
        )
        if paths and files.is_folder(self.spark, self.path):
            reader = reader.option("basePath", self.path)
        df = reader.load(list(map(files.literal_path, paths)) if paths else self.path)
        return self.chosen(df).select(column_names(self.schema))

    def stream(self, **options: object) -> DataFrame:
        """Read the source as a file stream."""
        parent, _, name = self.path.rpartition("/")
        reader = (
            files.configure_reader(self.spark.readStream, self.file_format)
            .schema(self.schema)
            .options(**options)
        )
        # The file stream source rejects a single-file path but accepts a glob that matches only that file.
        return self.chosen(
            reader.load(
                self.path
                if files.is_folder(self.spark, self.path)
                else f"{parent}/{{{name}}}"
            )
        )


@dataclass(frozen=True)
class Table:
    """A table that is overwritten in full or by partition."""

    spark: SparkSession
    path: str
    schema: str | None = None
    split_by: Sequence[str] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether a write to the table has completed."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the table. A table with a declared schema reads as empty until it is written."""
        if self.schema is None:
            return files.read_table(self.spark, self.path, self.file_format)
        return (
            self._read_as(StructType.fromDDL(self.schema))
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_or(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise return the result of ``compute``."""
        return self.read() if self.exists() else compute()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        df = self._conform(df)
        self.write(df)
        return self._read_as(df.schema)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._writer(df, "static").save(self.path)

    def write_unsorted(self, df: DataFrame) -> None:
        """Like :meth:`write`, but use concurrent writers to avoid a sort when each task writes few partitions."""
        with tuned(self.spark, _CONCURRENT_WRITER_CONF):
            self.write(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df, "dynamic").save(self.path)
        files.write_small_file(self.spark, f"{self.path}/_SUCCESS", b"")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)) if self.schema else df

    def _read_as(self, schema: StructType) -> DataFrame:
        return files.read_table(self.spark, self.path, self.file_format, schema).select(
            schema.names
        )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = (
            self._conform(df)
            .write.format(self.file_format)
            .partitionBy(*self.split_by)
            .mode("overwrite")
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer.options(
            partitionOverwriteMode=overwrite_mode,
            **files.FORMAT_OPTIONS.get(self.file_format, {}),
        )


@dataclass(frozen=True)
class UpsertTable(Table):
    """A table that supports upserts by key, partitioned by a single non-null date column.

    Each date has two directories, ``slot=0`` and ``slot=1``. An upsert writes each affected date once, to its inactive
    slot, then commits a small manifest under ``_versions`` listing the active slots. Upserts are therefore atomic: a
    failure at any point leaves the last version intact, and readers never see a partial upsert.
    """

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return self._current()[0] > 0

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._read_days(self._current()[1])

    def upsert(self, df: DataFrame, keys: Sequence[str], version_col: str) -> None:
        """Upsert rows with unique keys, keeping the highest ``version_col``. A key's date must not change."""
        version_count, active_slots = self._current()
        partition_date = col(self.split_by[0]).cast("string")
        merged_df = materialize(self._conform(df))
        target_slots = {
            day: 1 - active_slots.get(day, 1)
            for (day,) in merged_df.select(partition_date).distinct().collect()
        }
        if existing_slots := {
            day: active_slots[day] for day in target_slots if day in active_slots
        }:
            merged_df = last_per_key(
                self._read_days(existing_slots).unionByName(merged_df),
                keys,
                version_col,
            )
        slot_col = partition_date.isin(
            [day for day, slot in target_slots.items() if slot]
        ).cast("int")
        output_df = repartition_for_write(merged_df, self.split_by, keys).withColumn(
            "slot", slot_col
        )
        (self._folders.replace_partitions if version_count else self._folders.write)(
            output_df
        )
        files.write_small_file(
            self.spark,
            f"{self.path}/_versions/{version_count}",
            json.dumps(active_slots | target_slots).encode(),
        )

    @property
    def _folders(self) -> Table:
        return Table(
            self.spark, self.path, f"{self.schema}, slot int", ["slot", *self.split_by]
        )

    def _current(self) -> tuple[int, dict[str, int]]:
        """Return the number of committed versions and the active slot for each date."""
        for version in reversed(
            range(files.count_glob_matches(self.spark, f"{self.path}/_versions/*"))
        ):
            if (
                slots := files.read_small_json(
                    self.spark, f"{self.path}/_versions/{version}"
                )
            ) is not None:
                return version + 1, slots
        return 0, {}

    def _read_days(self, slots: dict[str, int]) -> DataFrame:
        partition_paths = [
            f"{self.path}/slot={slot}/{self.split_by[0]}={day}"
            for day, slot in slots.items()
        ]
        return Source(self.spark, self.path, self.schema).read(partition_paths)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str
    split_by: Sequence[str] = ()
    file_format: str = "parquet"

    def batch(self, batch_id: int) -> Table:
        """Return the partition for ``batch_id`` as a table."""
        return Table(
            self.spark,
            f"{self.path}/batch_id={batch_id}",
            self.schema,
            self.split_by,
            self.file_format,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        self.batch(batch_id).write(df)

    def read(self) -> DataFrame:
        """Read all batches. The result is empty until the first batch is written."""
        return self.read_with_batch_id().drop("batch_id")

    def before(self, batch_id: int) -> DataFrame:
        """Read only earlier batches, since a retried batch must not see the output of its previous attempt."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return (
            self.read_with_batch_id()
            .filter(col("batch_id") < batch_id)
            .drop("batch_id")
        )

    def read_with_batch_id(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        schema = StructType.fromDDL(f"{self.schema}, batch_id bigint")
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return files.read_table(self.spark, self.path, self.file_format, schema).select(
            schema.names
        )

    def finished_batches(self) -> int:
        """Return the number of completed batches, which is also the next batch ID."""
        return files.count_glob_matches(self.spark, f"{self.path}/batch_id=*/_SUCCESS")


@dataclass(frozen=True)
class Topic(BatchTable):
    """A message topic consumed as a file stream, so batches are published atomically and never rewritten."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch unless a previous attempt already published it."""
        if not self.batch(batch_id).exists():
            staging_table = Table(
                self.spark, f"{self.path}.drafts/{batch_id}", self.schema
            )
            staging_table.write(df)
            files.move_folder(self.spark, staging_table.path, self.batch(batch_id).path)

    def source(self) -> Source:
        """Return the topic as a source, creating its directory so consumers can start before the first publish."""
        files.make_folder(self.spark, self.path)
        return Source(self.spark, self.path, f"{self.schema}, batch_id bigint")


@dataclass(frozen=True)
class AssetTable:
    """A landing table (``rows``) with image bytes, plus a JSON ``manifest`` of the same records without the bytes."""

    rows: BatchTable
    manifest: BatchTable

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to the landing table, then build its manifest from the persisted rows."""
        self.manifest.append(self.rows.batch(batch_id).replace(df), batch_id)

    def records(self) -> DataFrame:
        """Read all landed records without the image bytes."""
        return self.rows.read().drop("image_binary")


class Lake:
    """A job's input and output directories. If ``root`` is omitted, output goes to a new shared scratch directory.

    ``input_format`` defaults to the ``spark.kerbside.input.format`` setting, or Parquet if that is unset.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        root: str | None = None,
        input_format: str | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")
        self.input_format = input_format or spark.conf.get(
            INPUT_FORMAT_SETTING, "parquet"
        )

    def input_path(self, name: str) -> str:
        """Return the path of an input table, which may be a file or a directory."""
        return f"{self.input_dir}/{name}.{self.input_format}"

    def source(self, name: str, *feeds: str) -> Source:
        """Return a source for an input table with its declared schema, optionally filtered to ``feeds``."""
        return Source(
            self.spark,
            self.input_path(name),
            INPUT_TABLES[name],
            self.input_format,
            feeds,
        )

    def input(self, name: str) -> DataFrame:
        """Read an input table in full."""
        return self.source(name).read()

    def deliveries(self, name: str, feed: str) -> DataFrame:
        """Read the raw deliveries for one feed."""
        return self.source(name, feed).read()

    def stored_files(self, kind: str) -> DataFrame:
        """Read the stored files of the given kind."""
        return self.input("stored_files").filter(col("kind") == kind)

    def table(
        self,
        name: str,
        schema: str | None = None,
        split_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        """Return the overwritable table at ``zone/name``."""
        return Table(self.spark, f"{self.root}/{name}", schema, split_by, file_format)

    def batch_table(
        self,
        name: str,
        schema: str,
        split_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> BatchTable:
        """Return the append-only table at ``zone/name``."""
        return BatchTable(
            self.spark, f"{self.root}/{name}", schema, split_by, file_format
        )

    def upsert_table(self, name: str, schema: str, date_col: str) -> UpsertTable:
        """Return the upsert table at ``zone/name``, partitioned by ``date_col``."""
        return UpsertTable(self.spark, f"{self.root}/{name}", schema, [date_col])

    def topic(self, name: str, schema: str) -> Topic:
        """Return the topic that holds a feed's published messages."""
        return Topic(self.spark, f"{self.root}/topics/{name}", schema)

    def asset_table(self, name: str, record_schema: str) -> AssetTable:
        """Return the landing table for records with an ``image_binary`` column."""
        return AssetTable(
            self.batch_table(
                f"landing/{name}", f"{record_schema}, image_binary binary"
            ),
            self.batch_table(
                f"audit/manifests/{name}", record_schema, file_format="json"
            ),
        )

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write a single row of run metrics under ``audit`` and log it."""
        stored_df = self.table(f"audit/{name}").replace(metrics_df)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, stored_df.first().asDict())

    def state(self, name: str, schema: str, batch_id: int) -> Table:
        """Return the table holding a job's state as of the end of a batch. State is empty before batch 0.

        Batches alternate between two directories, so a retried batch can still read the previous batch's state.
        """
        return self.table(f"control/state/{name}/{batch_id % 2}", schema)

    def new_load(
        self, job: str, source: Source, key: str
    ) -> Iterator[tuple[DataFrame, int]]:
        """Load a source incrementally, yielding the job's unprocessed rows and the batch ID to write them under.

        Only new or modified files are read, and nothing is yielded if there are none. Such files may repeat rows (e.g.
        after compaction), so they are deduplicated against previously loaded keys in the same range, which is empty for
        increasing IDs. The load is committed only after the caller's loop body succeeds, so a failed load is yielded
        again on retry and overwrites any partial output.
        """
        processed_files = self.batch_table(f"control/files/{job}", _FILE_SCHEMA)
        key_type = StructType.fromDDL(source.schema)[key].dataType.simpleString()
        ledger = self.batch_table(f"control/ledgers/{job}", f"{key} {key_type}")
        batch_id = ledger.finished_batches()
        new_files_df = files.list_files(self.spark, source.path)
        if batch_id == 0:
            pending_df = source.read()
        else:
            new_files_df = new_files_df.subtract(processed_files.before(batch_id))
            if not (paths := [file.path for file in new_files_df.collect()]):
                return
            pending_df = source.read(paths)
            min_key, max_key = pending_df.agg(F.min(key), F.max(key)).first()
            loaded_keys_df = prefilter_by_keys(
                ledger.before(batch_id).filter(col(key).between(min_key, max_key)),
                pending_df,
                [key],
            )
            if not loaded_keys_df.isEmpty():
                pending_df = pending_df.join(loaded_keys_df, key, "left_anti")
        yield pending_df, batch_id
        append_concurrently(
            batch_id, (processed_files, new_files_df), (ledger, pending_df)
        )


def append_concurrently(
    batch_id: int, *outputs: tuple[BatchTable | AssetTable, DataFrame]
) -> None:
    """Append a batch's outputs to their tables concurrently."""
    run_concurrently(
        outputs[0][1].sparkSession,
        (partial(table.append, df, batch_id) for table, df in outputs),
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    # limit(0) tells the optimiser that the DataFrame is empty, so it can prune joins and unions with it.
    return spark.createDataFrame([], schema).limit(0)
