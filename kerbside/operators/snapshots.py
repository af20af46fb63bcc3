"""Helpers for tables loaded as full, dated snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from kerbside.operators.rows import union_tagged

RETENTION_DAYS = 30


class NoSnapshotError(LookupError):
    """Raised when a table to be published has never been loaded."""


def get_latest_snapshot(snapshots: DataFrame, by: str = "ingest_date") -> DataFrame:
    """Return the latest snapshot. The date filter is pushed down to the scan, which skips other snapshots' files."""
    return snapshots.filter(col(by) == snapshots.select(F.max(by)).scalar())


def require_snapshot(snapshots: DataFrame, table_name: str) -> tuple[DataFrame, date]:
    """Return the latest snapshot and its date, or raise :class:`NoSnapshotError` if there is none."""
    latest_date = snapshots.agg(F.max("ingest_date")).first()[0]
    if latest_date is None:
        raise NoSnapshotError(
            f"No snapshot of {table_name} has been landed, so there is nothing to publish."
        )
    return snapshots.filter(col("ingest_date") == latest_date), latest_date


def compute_snapshot_ages(
    tables: Mapping[str, DataFrame],
    retention_days: int = RETENTION_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute each snapshot's row count and age, flagging those older than ``retention_days`` as expired.

    Ages are relative to ``as_of``, which defaults to the latest snapshot date across all tables. The windows
    process only one row per table and day.
    """
    dates = union_tagged(
        {name: table.select("ingest_date") for name, table in tables.items()}, "dataset"
    )
    reference_date = (
        lit(as_of) if as_of else F.max("ingest_date").over(Window.partitionBy())
    )
    return (
        dates.groupBy("dataset", "ingest_date")
        .agg(count("*").alias("row_count"))
        .withColumn("age_days", datediff(reference_date, "ingest_date"))
        .withColumn("expired", col("age_days") > retention_days)
        .withColumn(
            "expired_snapshots", count_if("expired").over(Window.partitionBy("dataset"))
        )
    )
