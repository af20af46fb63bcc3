"""File ingestion jobs for ridership CSVs, environmental sheets and boundary archives.

Loads are incremental: each run skips files already loaded into the same lake. Each file gets a row in ``audit/loads``,
and rejected records are written to ``quarantine`` with an error reason.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, length, lit, octet_length, when

from kerbside import schemas
from kerbside.functions.geometry import shape_counts, to_wkt
from kerbside.operators.rows import (
    get_shuffle_partitions,
    split_rejects,
    repartition_for_write,
    union_by_name,
)
from kerbside.session import cached, run_concurrently
from kerbside.sources import sheets
from kerbside.sources.lake import BatchTable, Lake, Source, append_concurrently
from kerbside.sources.shapefiles import read_archives

LOAD_AUDIT_SCHEMA = (
    "dataset string, source_url string, loaded_at timestamp, file_size_bytes bigint, row_count bigint, "
    "target string, processing_duration_seconds double"
)
BOUNDARY_FIELDS_SCHEMA = (
    f"{schemas.BOUNDARY_SCHEMA}, polygons int, rings int, vertices int"
)


@dataclass(frozen=True)
class FileLanding:
    """Loader for one file type, defined by its parser, schemas and the ``key`` column that identifies each file."""

    dataset: str
    key: str
    parse: Callable[[DataFrame], DataFrame]
    schema: str
    reject_schema: str = schemas.REJECT_SCHEMA

    def landing(self, lake: Lake) -> BatchTable:
        """Return the dataset's landing table."""
        return lake.batch_table(f"landing/{self.dataset}", self.schema, ["ingest_date"])

    def audit(self, lake: Lake) -> BatchTable:
        """Return the audit table of loaded files."""
        return lake.batch_table(f"audit/loads/{self.dataset}", LOAD_AUDIT_SCHEMA)

    def land(self, lake: Lake, files: DataFrame, batch_id: int) -> None:
        """Ingest a batch of files. Requires the ``source_url``, ``loaded_at`` and ``file_size_bytes`` columns."""
        landing = self.landing(lake)
        quarantine = lake.batch_table(f"quarantine/{self.dataset}", self.reject_schema)
        start_time = time.monotonic()
        with cached(self.parse(files)) as parsed:
            valid, rejected = split_rejects(parsed)
            landing.append(
                repartition_for_write(valid, landing.split_by, [self.key]), batch_id
            )
            audit_cols = {
                "dataset": lit(self.dataset),
                "target": when(isnotnull("row_count"), landing.path),
                "processing_duration_seconds": lit(time.monotonic() - start_time),
            }
            counts = valid.groupBy(self.key).agg(count("*").alias("row_count"))
            audit_rows = (
                files.join(counts, self.key, "left")
                .withColumns(audit_cols)
                .fillna(0, ["file_size_bytes", "row_count"])
            )
            append_concurrently(
                batch_id, (quarantine, rejected), (self.audit(lake), audit_rows)
            )


@dataclass(frozen=True, kw_only=True)
class FileFeed(FileLanding):
    """Loader for files stored as rows of a ``source``. ``describe`` selects the files and adds audit metadata."""

    source: Callable[[Lake], Source]
    describe: Callable[[DataFrame], DataFrame]

    def load(self, lake: Lake) -> BatchTable:
        """Ingest new files and return the landing table."""
        for batch, batch_id in lake.new_load(self.dataset, self.source(lake), self.key):
            self.land(lake, self.describe(batch), batch_id)
        return self.landing(lake)


def _describe_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumns(
        {
            "source_url": col("request"),
            "loaded_at": col("received_at"),
            "file_size_bytes": octet_length("body"),
        }
    )


def _describe_stored_archives(stored: DataFrame) -> DataFrame:
    return stored.filter(col("kind") == "archive").withColumns(
        {
            "source_url": col("address"),
            "loaded_at": col("saved_at"),
            "file_size_bytes": length("content"),
        }
    )


def boundary_records(archives: DataFrame) -> DataFrame:
    """Parse zipped shapefiles into records with WKT geometry, repartitioning before unzipping for parallelism."""
    records = read_archives(
        archives.repartition(get_shuffle_partitions(archives), "address")
    )
    return records.withColumns(
        {"geometry_wkt": to_wkt(col("shape")), **shape_counts(col("shape"))}
    ).drop("shape")


PASSENGER_FILES = FileFeed(
    dataset="passenger_volume",
    key="payload_id",
    source=lambda lake: lake.source("feed_payloads", "passenger_csv"),
    describe=_describe_deliveries,
    parse=sheets.parse_passenger_files,
    schema=f"payload_id bigint, ingest_date date, {schemas.PASSENGER_COUNT_SCHEMA}",
)
INDICATOR_SHEETS = FileFeed(
    dataset="environmental_indicators",
    key="payload_id",
    source=lambda lake: lake.source("feed_payloads", "indicator_csv"),
    describe=_describe_deliveries,
    parse=sheets.parse_indicator_sheets,
    schema=f"payload_id bigint, ingest_date date, {schemas.INDICATOR_YEAR_SCHEMA}",
)
BOUNDARY_ARCHIVES = FileFeed(
    dataset="admin_boundaries",
    key="address",
    source=lambda lake: lake.source("stored_files"),
    describe=_describe_stored_archives,
    parse=boundary_records,
    schema=f"address string, record_no int, ingest_date date, {BOUNDARY_FIELDS_SCHEMA}",
    reject_schema="address string, error string",
)


def passenger_csv_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load ridership CSV files into dated snapshots, resolving the five columns by name in each file."""
    return PASSENGER_FILES.load(Lake(spark, input_dir, lake_dir)).read()


def indicator_sheet_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the operators' yearly environmental sheets into dated snapshots, excluding totals and footnotes."""
    return INDICATOR_SHEETS.load(Lake(spark, input_dir, lake_dir)).read()


def boundary_archive_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load each record's attributes and WKT geometry from zipped shapefiles, keeping the source CRS (metres)."""
    return BOUNDARY_ARCHIVES.load(Lake(spark, input_dir, lake_dir)).read()


def load_audit_log(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load new files from all three feeds and return the audit log: one row per file, even if it loaded no rows."""
    lake = Lake(spark, input_dir, lake_dir)
    feeds = [PASSENGER_FILES, INDICATOR_SHEETS, BOUNDARY_ARCHIVES]
    run_concurrently(spark, (partial(feed.load, lake) for feed in feeds))
    return union_by_name(feed.audit(lake).read() for feed in feeds)


def timestamp_column_detection(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Detect each ridership file's candidate timestamp column, if any, and report its time range."""
    return sheets.detect_timestamp_columns(
        PASSENGER_FILES.source(Lake(spark, input_dir, lake_dir)).read()
    )
