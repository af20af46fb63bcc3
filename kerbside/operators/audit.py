"""Compare each load of a feed with the previous one to detect drops and spikes in volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from kerbside.functions.numbers import percent_change
from kerbside.operators.sequences import with_previous

VOLUME_COLUMNS = ["messages", "errors", "records_ingested", "size_bytes"]


def build_change_columns(count: Column, prev_count: Column) -> dict[str, Column]:
    """Build the ``previous_record_count`` and ``change_percentage`` columns, rounding the latter to two decimals."""
    return {
        "previous_record_count": prev_count,
        "change_percentage": F.round(percent_change(count, prev_count), 2),
    }


def with_record_count_changes(log_df: DataFrame) -> DataFrame:
    """Compare each log entry's ``records`` with the previous entry for the same dataset, in arrival order."""
    lagged_df = with_previous(
        log_df, ["dataset"], col("payload_id"), {"previous": struct("records")}
    )
    return lagged_df.withColumns(
        build_change_columns(col("records"), col("previous.records"))
    ).drop("previous")


def aggregate_volume(volumes_df: DataFrame, *keys: str) -> DataFrame:
    """Sum messages, errors, records and bytes by key."""
    return volumes_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in VOLUME_COLUMNS)
    )


def compute_daily_volume(volumes_df: DataFrame) -> DataFrame:
    """Compute each feed's daily volume and change since its previous day with data. The window has one row per day."""
    prev_count = lag("records_ingested").over(Window.partitionBy("feed").orderBy("day"))
    return aggregate_volume(volumes_df, "feed", "day").withColumns(
        build_change_columns(col("records_ingested"), prev_count)
    )
