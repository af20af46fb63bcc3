"""Extract image metadata from stored files and validate the records that reference them.

Stored files have a unique ``address`` and their bytes in ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length, lit, when, zeroifnull

from kerbside.functions.evaluation import evaluate_once
from kerbside.functions.images import format_dimensions, image_header
from kerbside.functions.numbers import size_kb
from kerbside.functions.text import file_stem
from kerbside.operators.rows import (
    first_error_reason,
    drop_existing_keys,
    salted_lookup,
)


def with_size(files: DataFrame) -> DataFrame:
    """Add ``size_bytes``."""
    return files.withColumn("size_bytes", length("content").cast("bigint"))


def measure(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and, for readable images, the format, width, height, dimensions and size in kilobytes."""
    width = col("header.width")
    height = col("header.height")
    return (
        with_size(files)
        .withColumn("header", image_header(col("content")))
        .withColumn("header", evaluate_once(col("header")))
        .withColumns(
            {
                "image_format": col("header.format"),
                "image_width": width,
                "image_height": height,
                "image_dimensions": format_dimensions(width, height),
                "image_size_kb": when(isnotnull("header"), size_kb(col("size_bytes"))),
            }
        )
        .drop("header")
    )


def profile_images(files: DataFrame) -> DataFrame:
    """Return one row of image metadata per file, with nulls for files that are not readable images."""
    return measure(files).select(
        "address",
        file_stem(col("address")).alias("image_id"),
        "image_format",
        col("image_width").alias("width"),
        col("image_height").alias("height"),
        "image_dimensions",
        col("image_size_kb").alias("size_kb"),
    )


def is_download_missing() -> Column:
    """Return whether a row's file is missing or empty, based on ``size_bytes``."""
    return zeroifnull("size_bytes") == 0


def image_error_reason() -> Column:
    """Return the error for a missing or unreadable image, or null if the image is valid."""
    return first_error_reason(
        {
            "Could not download image": is_download_missing(),
            "Unreadable image": isnull("image_format"),
        }
    )


def deduplicate_search_hits(hits: DataFrame, landed: DataFrame) -> DataFrame:
    """Deduplicate search hits with image metadata so that each file name lands once, from its first readable hit.

    Earlier failed hits are kept with their ``error``. Later hits, and all hits for a file name that has already
    landed, are dropped.
    """
    first_readable = F.min(
        when(image_error_reason().isNull(), col("payload_id"))
    ).alias("landing_payload")
    new_names = drop_existing_keys(
        hits.groupBy("file_name").agg(first_readable), landed, "file_name"
    )
    joined = salted_lookup(
        hits, new_names.withColumn("is_open", lit(True)), ["file_name"], ["payload_id"]
    )
    up_to_first_readable = isnull("landing_payload") | (
        col("payload_id") <= col("landing_payload")
    )
    return joined.filter(col("is_open") & up_to_first_readable).select(
        *hits.columns, image_error_reason().alias("error")
    )
