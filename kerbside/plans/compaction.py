"""Compact the small files produced by frequent appends, optionally converting the table format."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from kerbside.functions.documents import encode_json
from kerbside.functions.times import utc_month
from kerbside.plans.trusted import trusted_incident_points
from kerbside.schemas import INPUT_TABLES
from kerbside.session import materialize
from kerbside.sources import files
from kerbside.sources.lake import Lake, Table

TARGET_FILE_BYTES = 128 << 20


class CompactionError(RuntimeError):
    """Raised when the compacted table's rows do not match the source. The source is left unchanged."""


def compact(
    source: DataFrame, target: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a freshly read table, partitioned by one date-based column, into files of about the target size.

    The source is never modified, so an interrupted run leaves it intact, and a rerun overwrites the target. The output
    is validated by row count and checksum per partition. Returns ``files_before`` and ``files_after`` per partition.
    """
    (partition_col,) = target.split_by
    source_stats = materialize(_compute_partition_stats(source, partition_col))
    partition_bytes = dict(
        source_stats.select(col(partition_col).cast("string"), "bytes").collect()
    )
    file_counts = [
        math.ceil(size / target_file_bytes) for size in partition_bytes.values()
    ]
    task_offsets = [0, *accumulate(file_counts)]
    # Use one task per output file. array_position cannot match null, so map the null partition to an empty string.
    partition_values = lit([name or "" for name in partition_bytes]).cast(
        "array<string>"
    )
    partition_index = (
        array_position(
            partition_values, coalesce(col(partition_col).cast("string"), lit(""))
        ).cast("int")
        - 1
    )
    bucket = pmod(
        _row_hash(source), get(lit(file_counts).cast("array<int>"), partition_index)
    )
    task_id = (get(lit(task_offsets), partition_index) + bucket).cast("int")
    target.write_unsorted(source.repartitionById(max(task_offsets[-1], 1), task_id))

    compacted = files.read_table(
        target.spark, target.path, target.file_format, source.schema
    )
    target_stats = materialize(_compute_partition_stats(compacted, partition_col))
    if set(source_stats.drop("files", "bytes").collect()) != set(
        target_stats.drop("files", "bytes").collect()
    ):
        raise CompactionError(
            f"{target.path} does not hold the same rows as its source."
        )
    before = source_stats.withColumnRenamed("files", "files_before")
    after = target_stats.withColumnRenamed("files", "files_after")
    combined = before.unionByName(after, allowMissingColumns=True)
    return combined.groupBy(partition_col).agg(
        *(F.max(name).alias(name) for name in ("files_before", "files_after"))
    )


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(encode_json(struct(*sorted(df.columns))))


def _compute_partition_stats(df: DataFrame, partition_col: str) -> DataFrame:
    """Compute each partition's total ``files``, ``bytes`` and ``rows``, and an order-independent ``checksum``."""
    per_file = df.groupBy(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        count("*").alias("rows"),
        F.sum(_row_hash(df).cast("decimal(38, 0)")).alias("checksum"),
    )
    totals = (F.sum(name).alias(name) for name in ("rows", "checksum"))
    return per_file.groupBy(partition_col).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes"), *totals
    )


def landing_table_compaction(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    input_format: str | None = None,
    output_format: str = "orc",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the incident table, partitioned by ``year_month``, and publish incident points from the result.

    The table is written to the lake's ``compacted`` directory, which any job can use as its input directory.
    """
    lake = Lake(spark, input_dir, lake_dir, input_format)
    schema = f"{INPUT_TABLES['road_incidents']}, year_month string"
    landed = files.read_table(
        spark, lake.input_path("road_incidents"), lake.input_format, schema
    )
    compacted = lake.table(
        f"compacted/road_incidents.{output_format}",
        schema,
        ["year_month"],
        output_format,
    )
    file_counts = compact(landed, compacted, target_file_bytes)
    points = trusted_incident_points(
        spark, f"{lake.root}/compacted", lake.root, input_format=output_format
    )
    by_month = compacted.read().groupBy("year_month")
    return (
        by_month.agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .join(
            points.groupBy(utc_month(col("point_time")).alias("year_month")).count(),
            "year_month",
            "left",
        )
        .withColumn("trusted_points", zeroifnull("count"))
        .drop("count")
        .join(file_counts, "year_month")
    )
