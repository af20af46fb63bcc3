"""Reports on road incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import incidents
from kerbside.operators.hotspots import find_hotspots
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.sources.lake import Lake


def incident_clusters(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the count and centroid of incident versions for each road and cause."""
    lake = Lake(spark, input_dir, lake_dir)
    return lake.table("exploitation/incident_clusters").replace(
        incidents.clusters(TrustedZone(lake).incident_points())
    )


def incident_hotspots(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find contiguous areas with above-average incident density, regardless of road or cause."""
    return find_hotspots(
        TrustedZone(Lake(spark, input_dir, lake_dir)).incident_points()
    )


def incident_calendar_profile(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report incident frequency and the most common cause by road category, weekday and hour."""
    return incidents.build_calendar_profile(
        TrustedZone(Lake(spark, input_dir, lake_dir)).incident_points()
    )


def incident_listing_spells(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize repeated polls to measure how long each incident remained in the feed."""
    return incidents.sessionize_listings(
        Lake(spark, input_dir, lake_dir).input("road_incidents")
    )


def incident_message_batches(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the incident feed in batches of ten and count the monthly partitions each batch would affect."""
    return incidents.summarise_message_batches(
        Lake(spark, input_dir, lake_dir).input("road_incidents")
    )


def approx_distinct_incidents(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the approximate distinct incident count for each road, per month and overall."""
    return incidents.approx_distinct_incidents(
        Lake(spark, input_dir, lake_dir).input("road_incidents")
    )
