"""Ingest downloaded files from a drop folder with one subfolder per dataset."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    make_valid_utf8,
    when,
)

from kerbside import schemas
from kerbside.functions.times import to_utc_date, utc_midnight
from kerbside.operators import media
from kerbside.operators.rows import drop_existing_keys, union_tagged
from kerbside.plans.file_loads import (
    BOUNDARY_FIELDS_SCHEMA,
    FileLanding,
    boundary_records,
)
from kerbside.session import run_concurrently, tuned
from kerbside.sources import files, sheets
from kerbside.sources.lake import Lake

_SOURCE_SCHEMA = "file_name string, ingest_date date"
_IMAGE_FIELDS_SCHEMA = (
    f"image_format string, image_dimensions string, {schemas.IMAGE_SCHEMA}"
)
_REJECTED_FILE_SCHEMA = "file_name string, error string"
_REJECTED_LINE_SCHEMA = "file_name string, item_index int, error string, raw string"

# Spark's default open cost of 4 MB limits a task to 32 files, however small. Lowering it raises the limit to 2,048.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def _parse_text(parse: Callable[[DataFrame], DataFrame], loose: DataFrame) -> DataFrame:
    body = make_valid_utf8(col("content").cast("string"))
    payloads = loose.withColumns(
        {"payload_id": col("file_name"), "received_at": col("saved_at"), "body": body}
    )
    return parse(payloads).withColumnRenamed("payload_id", "file_name")


_parse_counts = partial(_parse_text, sheets.parse_passenger_files)
_parse_sheets = partial(_parse_text, sheets.parse_indicator_sheets)


def _parse_archives(loose: DataFrame) -> DataFrame:
    return boundary_records(
        loose.withColumn("address", col("file_name"))
    ).withColumnRenamed("address", "file_name")


def _parse_images(loose: DataFrame) -> DataFrame:
    derived_cols = {
        "ingest_date": to_utc_date(col("saved_at")),
        "error": when(isnull("image_format"), "Unreadable image"),
    }
    return (
        media.measure(loose)
        .withColumns(derived_cols)
        .withColumnRenamed("content", "image_binary")
    )


def _build_subfolder_config(
    name: str,
    parse: Callable[[DataFrame], DataFrame],
    fields_schema: str,
    reject_schema: str,
) -> dict[str, FileLanding]:
    return {
        name: FileLanding(
            f"dropped/{name}",
            "file_name",
            parse,
            f"{_SOURCE_SCHEMA}, {fields_schema}",
            reject_schema,
        )
    }


SUBFOLDERS = (
    _build_subfolder_config(
        "passenger_volume",
        _parse_counts,
        schemas.PASSENGER_COUNT_SCHEMA,
        _REJECTED_LINE_SCHEMA,
    )
    | _build_subfolder_config(
        "environmental_indicators",
        _parse_sheets,
        schemas.INDICATOR_YEAR_SCHEMA,
        _REJECTED_LINE_SCHEMA,
    )
    | _build_subfolder_config(
        "admin_boundaries",
        _parse_archives,
        f"record_no int, {BOUNDARY_FIELDS_SCHEMA}",
        _REJECTED_FILE_SCHEMA,
    )
    | _build_subfolder_config(
        "images", _parse_images, _IMAGE_FIELDS_SCHEMA, _REJECTED_FILE_SCHEMA
    )
)


def drop_folder_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    ingest_date: date | None = None,
) -> DataFrame:
    """Ingest each CSV file, sheet, archive and image in the drop folder once, and return an audit row per file.

    :data:`SUBFOLDERS` defines the subfolders; missing ones are skipped. Files are identified by their path relative to
    the subfolder. New files are written under ``ingest_date``, which defaults to today (UTC).
    """
    lake = Lake(spark, input_dir, lake_dir)
    day = ingest_date or datetime.now(UTC).date()
    with tuned(spark, _SMALL_FILE_SETTINGS):
        run_concurrently(
            spark, (partial(_land_new_files, lake, name, day) for name in SUBFOLDERS)
        )
    audits = {
        name: landing.audit(lake)
        .read()
        .select(col("source_url").alias("file_name"), "file_size_bytes", "row_count")
        for name, landing in SUBFOLDERS.items()
    }
    dimensions = (
        SUBFOLDERS["images"]
        .landing(lake)
        .read()
        .select("file_name", "image_dimensions")
        .hint("merge")
    )
    return union_tagged(
        audits | {"images": audits["images"].join(dimensions, "file_name", "left")},
        "dataset",
    )


def _land_new_files(lake: Lake, subfolder: str, day: date) -> None:
    landing = SUBFOLDERS[subfolder]
    folder = f"{lake.input_dir}/{subfolder}"
    if not files.exists(lake.spark, folder):
        return
    processed_files = lake.batch_table(
        f"control/ledgers/{landing.dataset}", "file_name string"
    )
    batch_id = processed_files.finished_batches()
    raw_files = files.read_loose_files(lake.spark, folder)
    if batch_id > 0:
        unprocessed = drop_existing_keys(
            raw_files.select("file_name"), processed_files.before(batch_id), "file_name"
        )
        if not (new_names := [name for (name,) in unprocessed.collect()]):
            return
        raw_files = files.read_loose_files(lake.spark, folder, new_names)
    metadata_cols = {
        "saved_at": utc_midnight(lit(day)),
        "source_url": col("file_name"),
        "loaded_at": current_timestamp(),
    }
    landing.land(lake, raw_files.withColumns(metadata_cols), batch_id)
    processed_files.append(raw_files, batch_id)
