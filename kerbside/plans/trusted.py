"""Jobs that publish the trusted zone tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbside import schemas
from kerbside.functions.times import utc_month
from kerbside.operators import (
    boundaries,
    columns,
    environment,
    incidents,
    posts,
    ridership,
)
from kerbside.operators.quality import check_table_health
from kerbside.operators.rows import last_per_key, split_rejects
from kerbside.operators.snapshots import require_snapshot, compute_snapshot_ages
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import cached, run_concurrently
from kerbside.sources import catalog, files
from kerbside.sources.lake import Lake, Table

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = ("passenger_volume", "environmental_indicators", "admin_boundaries")
# Descriptive air reading columns to publish, provided the feed still populates them.
EXPECTED_AIR_COLUMNS = (
    "data",
    "latitud",
    "longitud",
    "contaminant",
    "unitats",
    "municipi",
    "nom_estacio",
    "area_urbana",
    "codi_eoi",
    "altitud",
    "comarca",
)


def trusted_passenger_volume(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the latest ridership snapshot, dropping duplicates and rows without a station."""
    lake = Lake(spark, input_dir, lake_dir)
    landed_df, snapshot_date = require_snapshot(
        lake.input("passenger_volume"), "passenger_volume"
    )
    return _publish(
        TrustedZone(lake).passenger_table,
        ridership.clean_counts(landed_df),
        snapshot_date,
    )


def trusted_indicators(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the latest environmental snapshot, setting NaN to null and dropping duplicates and rows with no year."""
    lake = Lake(spark, input_dir, lake_dir)
    landed_df, snapshot_date = require_snapshot(
        lake.input("environmental_indicators"), "environmental_indicators"
    )
    return _publish(
        TrustedZone(lake).indicator_table,
        environment.clean_indicators(landed_df),
        snapshot_date,
    )


def trusted_boundaries(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    rebuild_crossing: bool = False,
) -> DataFrame:
    """Clean the latest district boundaries and publish them in longitude/latitude coordinates.

    Invalid geometries are quarantined. This includes those with intersecting rings unless ``rebuild_crossing`` is set.
    """
    lake = Lake(spark, input_dir, lake_dir)
    landed_df, snapshot_date = require_snapshot(
        lake.input("admin_boundaries"), "admin_boundaries"
    )
    validated_df = boundaries.clean_and_validate_shapes(landed_df)
    with cached(
        boundaries.rebuild_invalid_shapes(validated_df)
        if rebuild_crossing
        else validated_df
    ) as validated_df:
        valid_df, rejected_df = split_rejects(validated_df)
        lake.table(
            "quarantine/trusted_boundaries", f"{schemas.BOUNDARY_SCHEMA}, error string"
        ).write(rejected_df)
        counts_df = validated_df.agg(
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count("error").alias("invalid_rows"),
        )
        lake.report("boundary_cleaning", counts_df)
        return _publish(
            TrustedZone(lake).boundary_table,
            boundaries.to_districts(valid_df),
            snapshot_date,
        ).drop("shape")


def trusted_zone_refresh(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the scheduled refresh: publish and validate the three snapshot tables, then list expired snapshot copies.

    If ``database`` is set, the tables are also saved there as catalog tables. Nothing is deleted.
    """
    lake = Lake(spark, input_dir, lake_dir)
    jobs = (trusted_passenger_volume, trusted_indicators, trusted_boundaries)
    run_concurrently(spark, (partial(job, spark, input_dir, lake.root) for job in jobs))

    tables = {name: lake.table(f"trusted/{name}") for name in SNAPSHOT_TABLES}
    published_dfs = check_published(tables)
    if database:
        for name, df in published_dfs.items():
            catalog.publish_table(df, f"{database}.{name}")

    snapshots_df = compute_snapshot_ages(
        {name: lake.input(name) for name in SNAPSHOT_TABLES}
    )
    latest_df = last_per_key(
        snapshots_df.select("dataset", "ingest_date", "row_count"),
        ["dataset"],
        "ingest_date",
    )
    report_df = lake.table("audit/trusted_refresh").replace(
        latest_df.toDF("dataset", "snapshot_date", "landed_rows")
        .join(
            check_table_health(spark, published_dfs).withColumnRenamed(
                "row_count", "trusted_rows"
            ),
            "dataset",
        )
        .withColumn("removed_rows", col("landed_rows") - col("trusted_rows"))
        .select(
            "dataset",
            "snapshot_date",
            "landed_rows",
            "trusted_rows",
            "removed_rows",
            "status",
        )
    )
    snapshot_copies = {
        name: files.read_table(spark, _snapshot_copies_dir(table))
        for name, table in tables.items()
    }
    lake.table("audit/expired_copies").write(
        compute_snapshot_ages(snapshot_copies).filter("expired")
    )
    return report_df


def check_published(tables: dict[str, Table]) -> dict[str, DataFrame]:
    """Read the published tables, raising ``FileNotFoundError`` if any are missing and warning if any are empty."""
    if missing := [name for name, table in tables.items() if not table.exists()]:
        raise FileNotFoundError(f"Trusted tables are missing: {', '.join(missing)}.")
    published_dfs = {name: table.read() for name, table in tables.items()}
    for name, df in published_dfs.items():
        if df.isEmpty():
            log.warning("The trusted table %s is empty.", name)
    return published_dfs


def trusted_incident_points(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    month: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Upsert new city road incident messages as points with calendar features, keeping the latest message per point.

    Incomplete messages are quarantined. ``month`` (``yyyy-MM``) restricts the job to incidents in that month. Output
    is then written under ``months`` in the lake so that reports cannot mistake it for the full dataset.
    """
    lake = Lake(spark, input_dir, lake_dir, input_format)
    if month:
        lake = Lake(spark, input_dir, f"{lake.root}/months/{month}", input_format)
    zone = TrustedZone(lake)
    quarantine_table = lake.batch_table(
        "quarantine/incident_points", schemas.REJECTED_INCIDENT_SCHEMA
    )
    for landed_df, batch_id in lake.new_load(
        "incident_points", lake.source("road_incidents"), "msg_id"
    ):
        messages_df = (
            landed_df.filter(utc_month(col("timestamp")) == month)
            if month
            else landed_df
        )
        _, rejected_df = split_rejects(
            messages_df.withColumn("error", incidents.missing_value_reason())
        )
        writes = [
            partial(zone.upsert_incident_points, messages_df),
            partial(quarantine_table.append, rejected_df, batch_id),
        ]
        run_concurrently(spark, writes)
    return zone.incident_points()


def trusted_air_days(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the mean pollution level per station and day, recomputing days that have new readings."""
    lake = Lake(spark, input_dir, lake_dir)
    zone = TrustedZone(lake)
    for readings_df, batch_id in lake.new_load(
        "air_days", lake.source("air_readings"), "reading_id"
    ):
        zone.station_days.add(readings_df, batch_id)
    return zone.air_days()


def trusted_posts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the first complete record for each social post, including its image, and return the manifest."""
    lake = Lake(spark, input_dir, lake_dir)
    landed_df = lake.input("posts")
    published_df = TrustedZone(lake).post_table.replace(posts.clean_posts(landed_df))
    manifest_df = published_df.drop("received_at", "image_binary", "hand_label")
    lake.table("audit/manifests/trusted_posts", file_format="json").write(manifest_df)
    lake.report("post_cleaning", posts.compute_cleaning_funnel(landed_df))
    return manifest_df


def post_cleaning_funnel(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile landed and trusted posts by counting incomplete, duplicate and retained rows."""
    return posts.compute_cleaning_funnel(
        Lake(spark, input_dir, lake_dir).input("posts")
    )


def empty_column_pruning(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the expected air reading columns that exist and are populated, and report column completeness."""
    lake = Lake(spark, input_dir, lake_dir)
    readings_df = files.read_table(
        spark, lake.input_path("air_readings"), lake.input_format
    )
    completeness_df = lake.table("audit/air_columns").replace(
        columns.profile_column_completeness(readings_df, EXPECTED_AIR_COLUMNS)
    )
    pruned_df = columns.select_populated_columns(readings_df, completeness_df)
    if pruned_df.columns:
        lake.table("trusted/air_reading_details").write(pruned_df)
    else:
        log.warning(
            "No wanted air column holds a value, so there is nothing to publish."
        )
    return completeness_df


def snapshot_retention(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag landed snapshots more than 30 days older than the latest one across all tables. Nothing is deleted."""
    lake = Lake(spark, input_dir, lake_dir)
    return compute_snapshot_ages({name: lake.input(name) for name in SNAPSHOT_TABLES})


def _snapshot_copies_dir(table: Table) -> str:
    return f"{table.path}_copies"


def _publish(table: Table, df: DataFrame, snapshot_date: date) -> DataFrame:
    """Overwrite a trusted table and archive a copy partitioned by snapshot date."""
    published_df = table.replace(df)
    Table(
        table.spark, f"{_snapshot_copies_dir(table)}/ingest_date={snapshot_date}"
    ).write(published_df.drop("ingest_date"))
    return published_df
