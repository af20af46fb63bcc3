"""Reports on rail ridership, operator energy use and carbon emissions, plus the dashboard KPI summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from kerbside.operators import boundaries, environment, ridership, summary
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import run_concurrently
from kerbside.sources.lake import Lake


def peak_slots(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the top ten half-hour slots by network-wide passenger volume."""
    lake = Lake(spark, input_dir, lake_dir)
    return lake.table("exploitation/peak_slots").replace(
        ridership.peak_slots(TrustedZone(lake).passenger_volume())
    )


def station_usage(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write total and mean boardings and alightings per station, in descending order of passenger flow."""
    lake = Lake(spark, input_dir, lake_dir)
    usage_df = ridership.station_usage(TrustedZone(lake).passenger_volume())
    return lake.table("exploitation/station_usage").replace(
        usage_df.orderBy(ridership.order_by_flow_desc())
    )


def station_peaks(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the peak half-hour slot for each station."""
    return ridership.find_station_peaks(
        TrustedZone(Lake(spark, input_dir, lake_dir)).passenger_volume()
    )


def top_stations(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank the top ten stations by passenger volume."""
    return ridership.top_stations(
        TrustedZone(Lake(spark, input_dir, lake_dir)).passenger_volume()
    )


def district_flow(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each city district's rail passenger flow and its share of the total."""
    lake = Lake(spark, input_dir, lake_dir)
    zone = TrustedZone(lake)
    district_names = boundaries.get_district_names(zone.newest("admin_boundaries"))
    flow_df = ridership.district_flow(
        zone.passenger_volume(), lake.input("station_districts"), district_names
    )
    return lake.table("exploitation/district_flow").replace(flow_df)


def ridership_snapshot_changes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the stations added, removed or updated in each ridership snapshot, with passenger count deltas."""
    return ridership.diff_snapshots(
        Lake(spark, input_dir, lake_dir).input("passenger_volume")
    )


def co2_trends(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each operator's carbon intensity and energy use with year-over-year changes."""
    lake = Lake(spark, input_dir, lake_dir)
    return lake.table("exploitation/co2_trends").replace(
        environment.co2_trends(TrustedZone(lake).indicators())
    )


def energy_mix(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the electric and diesel shares of each operator's annual energy use."""
    lake = Lake(spark, input_dir, lake_dir)
    return lake.table("exploitation/energy_mix").replace(
        environment.energy_mix(TrustedZone(lake).indicators())
    )


def investment_return(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each operator's annual carbon intensity reduction relative to its environmental investment."""
    return environment.compute_investment_return(
        TrustedZone(Lake(spark, input_dir, lake_dir)).indicators()
    )


def carbon_total_change(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each operator's carbon intensity change over its full time series, and its 2019 energy mix."""
    return environment.compute_total_change(
        TrustedZone(Lake(spark, input_dir, lake_dir)).indicators()
    )


def kpi_summary(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the five dashboard tables and a JSON KPI summary, and return the KPIs as a single flattened row."""
    lake = Lake(spark, input_dir, lake_dir)
    reports = (
        peak_slots,
        station_usage,
        co2_trends,
        energy_mix,
        district_flow,
        investment_return,
    )
    slots_df, usage_df, trends_df, energy_mix_df, districts_df, roi_df = (
        run_concurrently(
            spark, (partial(report, spark, input_dir, lake.root) for report in reports)
        )
    )
    kpi_df = lake.table("exploitation/kpi_summary", file_format="json").replace(
        spark.range(1, numPartitions=1).select(
            current_timestamp().alias("generation_timestamp"),
            summary.passenger_metrics(usage_df, slots_df).alias("passenger_metrics"),
            summary.environmental_metrics(trends_df, energy_mix_df, roi_df).alias(
                "environmental_metrics"
            ),
            summary.spatial_metrics(districts_df).alias("spatial_metrics"),
        )
    )
    return kpi_df.select(
        "passenger_metrics.*", "environmental_metrics.*", "spatial_metrics.*"
    )
