"""Ingest tables that arrive as standalone files, such as one-off exports too large for a single payload row."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import columns
from kerbside.operators.rows import split_rejects
from kerbside.sources.files import read_delimited
from kerbside.sources.lake import Table


def land_csv_export(
    spark: SparkSession,
    path: str,
    lake_dir: str,
    name: str,
    ingest_date: date,
    separator: str = ";",
) -> DataFrame:
    """Load CSV files sharing a header as a daily snapshot of ``landing/exports/<name>``, quarantining bad rows."""
    header = spark.read.csv(path, sep=separator, header=True).columns
    placeholder_schema = ", ".join(
        f"cell_{index} string" for index in range(len(header))
    )
    valid, rejected = split_rejects(
        read_delimited(spark, path, placeholder_schema, separator)
    )
    Table(
        spark, f"{lake_dir}/quarantine/exports/{name}/ingest_date={ingest_date}"
    ).write(rejected.select("error", "raw"))
    return land_export(
        valid.drop("raw").toDF(*header),
        f"{lake_dir}/landing/exports/{name}",
        ingest_date,
    )


def land_export(
    df: DataFrame,
    path: str,
    ingest_date: date,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame with any schema as a daily snapshot under ``path``, and return the snapshot.

    ``column_mapping`` renames known columns; other column names are normalized. All values are stored as strings,
    except that ``year`` must be numeric and a detected timestamp column becomes ``timestamp``.
    """
    normalized = columns.stringify(
        columns.normalize_columns(
            columns.rename_existing_columns(df, column_mapping or {})
        )
    )
    if "year" in normalized.columns:
        normalized = columns.cast_to_int_or_drop(normalized, "year")
    return Table(df.sparkSession, f"{path}/ingest_date={ingest_date}").replace(
        columns.detect_timestamp(normalized)
    )
