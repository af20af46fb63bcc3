"""Geospatial reports: district boundaries, spatial joins and risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from kerbside.operators import boundaries, incidents, ridership, risk
from kerbside.operators.rows import split_rejects
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import run_concurrently, materialize
from kerbside.sources.lake import Lake
from kerbside.sources.shapefiles import read_archives


def district_directory(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the current districts with display names and their reported area and perimeter."""
    return boundaries.build_district_directory(
        TrustedZone(Lake(spark, input_dir, lake_dir)).newest("admin_boundaries")
    )


def boundary_validity(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the unclosed, too-short, zero-area and intersecting rings of each landed district shape before repair."""
    return boundaries.build_validity_report(
        Lake(spark, input_dir, lake_dir).input("admin_boundaries")
    )


def crossing_shape_repair(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the current districts in lon/lat, with self-intersecting shapes ``rebuilt`` instead of rejected."""
    latest = TrustedZone(Lake(spark, input_dir, lake_dir)).newest("admin_boundaries")
    valid = boundaries.rebuild_invalid_shapes(
        boundaries.clean_and_validate_shapes(latest)
    ).filter(isnull("error"))
    return boundaries.to_districts(valid, "rebuilt").drop("shape")


def traced_shape_repair(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert hand-traced district outlines to valid lon/lat polygons, quarantining any that cannot be repaired."""
    lake = Lake(spark, input_dir, lake_dir)
    traced = lake.input("traced_boundaries")
    valid, rejected = split_rejects(
        materialize(
            boundaries.rebuild_invalid_shapes(
                boundaries.clean_and_validate_shapes(traced)
            )
        )
    )
    lake.table("quarantine/traced_boundaries").write(
        rejected.select(*traced.columns, "error")
    )
    return boundaries.to_districts(valid, "shape_id", "rebuilt").drop("shape")


def archive_shapes_to_lon_lat(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reproject the polygons of all boundary archives from UTM to lon/lat, without cleaning or repair."""
    shapes = read_archives(Lake(spark, input_dir, lake_dir).stored_files("archive"))
    return boundaries.summarize_lon_lat_shapes(shapes, "address", "record_no")


def incidents_in_districts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Spatially join each incident message to every district that contains its coordinates."""
    lake = Lake(spark, input_dir, lake_dir)
    messages = lake.input("road_incidents").select(
        "msg_id", "id", "road", "longitude", "latitude"
    )
    points = messages.withColumnsRenamed(
        {"id": "incident_id", "longitude": "lon", "latitude": "lat"}
    )
    joined = risk.join_to_districts(points, TrustedZone(lake).districts())
    return joined.select("msg_id", "district_code", "incident_id", "road")


def district_risk(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each district's risk index, weighting mean air pollution and road incidents equally."""
    lake = Lake(spark, input_dir, lake_dir)
    return lake.table("exploitation/district_risk").replace(
        _load_scored_districts(TrustedZone(lake)).select(risk.DISTRICT_RISK_COLUMNS)
    )


def district_daily_risk(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute daily risk per district, counting each incident at its own location."""
    zone = TrustedZone(Lake(spark, input_dir, lake_dir))
    return risk.compute_daily_risk(
        zone.districts(), zone.air_days(), zone.incident_points()
    )


def district_mobility_overview(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each district's rail ridership to its air quality, incident and risk metrics."""
    lake = Lake(spark, input_dir, lake_dir)
    zone = TrustedZone(lake)
    ridership_totals = ridership.compute_district_totals(
        zone.passenger_volume(), lake.input("station_districts")
    )
    return risk.build_mobility_overview(_load_scored_districts(zone), ridership_totals)


def risk_map_features(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the risk map's districts, air stations and incident clusters as GeoJSON lines, partitioned by layer."""
    lake = Lake(spark, input_dir, lake_dir)
    zone = TrustedZone(lake)
    layer_loaders = [
        zone.districts,
        lambda: materialize(zone.air_days()),
        lambda: materialize(incidents.clusters(zone.incident_points())),
    ]
    districts, air_days, clusters = run_concurrently(spark, layer_loaders)
    scored = risk.score_districts(
        districts, risk.aggregate_by_position(air_days, clusters)
    )
    features = lake.table("exploitation/risk_map").replace(
        risk.build_map_features(scored, air_days, clusters)
    )
    lake.table(
        "exploitation/risk_map_geojson",
        "feature string, layer string",
        ["layer"],
        "text",
    ).write(features)
    return features


def air_near_incidents(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each station's daily air quality to same-day road incidents within 500 metres."""
    zone = TrustedZone(Lake(spark, input_dir, lake_dir))
    return risk.join_air_to_nearby_incidents(zone.air_days(), zone.incident_points())


def _load_scored_districts(zone: TrustedZone) -> DataFrame:
    def compute_position_metrics() -> DataFrame:
        return materialize(
            risk.aggregate_by_position(
                zone.air_days(), incidents.clusters(zone.incident_points())
            )
        )

    # Preparing the few shapes takes many short stages, so aggregate the large tables concurrently to use idle capacity.
    return risk.score_districts(
        *run_concurrently(zone.lake.spark, [zone.districts, compute_position_metrics])
    )
