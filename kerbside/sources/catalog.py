"""Publish datasets to the catalog and resolve them from the catalog, trusted zone or landing zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kerbside.operators.rows import union_tagged
from kerbside.operators.snapshots import get_latest_snapshot
from kerbside.sources import files


class ResolvedDataset(NamedTuple):
    """A dataset's origin (``catalog``, ``trusted``, ``raw`` or ``missing``) and its DataFrame, if found."""

    origin: str
    rows: DataFrame | None = None


def publish_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Save a DataFrame as a catalog table: ``overwrite`` replaces it, ``ignore`` creates it only if it doesn't exist."""
    df.write.format("parquet").mode(mode).saveAsTable(name)


def load_first_available(
    spark: SparkSession, datasets: Sequence[str], database: str, lake_dir: str
) -> dict[str, ResolvedDataset]:
    """Load datasets from the catalog. If none are published, each falls back to the trusted zone, then to landing.

    Catalog use is all-or-nothing, so published tables are never mixed with uncleaned files.
    """
    published_names = [
        name for name in datasets if spark.catalog.tableExists(f"{database}.{name}")
    ]

    def resolve_dataset(name: str) -> ResolvedDataset:
        if published_names:
            return (
                ResolvedDataset("catalog", spark.table(f"{database}.{name}"))
                if name in published_names
                else ResolvedDataset("missing")
            )
        if files.has_data_files(spark, trusted_path := f"{lake_dir}/trusted/{name}"):
            return ResolvedDataset("trusted", files.read_table(spark, trusted_path))
        if files.has_data_files(spark, landing_path := f"{lake_dir}/landing/{name}"):
            return ResolvedDataset(
                "raw",
                get_latest_snapshot(
                    files.read_table(spark, landing_path).drop("batch_id")
                ),
            )
        return ResolvedDataset("missing")

    return {name: resolve_dataset(name) for name in datasets}


def describe_datasets(
    spark: SparkSession, datasets: Mapping[str, ResolvedDataset]
) -> DataFrame:
    """Return the origin, row count and column count of each dataset. Counts are null for missing datasets."""

    def describe(origin: str, df: DataFrame | None) -> DataFrame:
        row_count_df = (
            spark.range(1).select(lit(None).cast("bigint"))
            if df is None
            else df.agg(count("*"))
        )
        column_count = lit(None if df is None else len(df.columns)).cast("int")
        return row_count_df.toDF("row_count").select(
            lit(origin).alias("origin"), "row_count", column_count.alias("column_count")
        )

    return union_tagged(
        {name: describe(*dataset) for name, dataset in datasets.items()}, "dataset"
    )
