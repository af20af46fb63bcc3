"""Risk metrics that combine air pollution and road incidents.

``districts`` holds trusted boundaries with a ``shape`` column, ``air_days`` holds daily measurements per station,
and incidents are passed as points or clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.documents import encode_json
from kerbside.functions.earth import is_valid_lon_lat
from kerbside.functions.geometry import point_to_geojson, shape_to_geojson
from kerbside.functions.numbers import parse_decimal
from kerbside.functions.text import repair_mojibake
from kerbside.functions.times import to_utc_date
from kerbside.operators.nearness import aggregate_within_radius
from kerbside.operators.rows import all_present, salted_lookup, union_by_name
from kerbside.operators.spatial import join_points_to_zones
from kerbside.session import run_concurrently, materialize

# Weights of the pollution level and the incident count in the risk index.
WEIGHTS = (0.5, 0.5)
DISTRICT_RISK_COLUMNS = [
    "district_code",
    "district_name",
    "avg_aq",
    "total_incidents",
    "risk_index",
]


def risk_index(
    pollution_col: str, incidents_col: str, weights: tuple[float, float] = WEIGHTS
) -> Column:
    """Return the unscaled weighted sum of pollution level and incident count, treating nulls as 0."""
    return (
        weights[0] * zeroifnull(pollution_col) + weights[1] * zeroifnull(incidents_col)
    ).alias("risk_index")


def _get_air_measurements(air_days: DataFrame) -> DataFrame:
    measurements = air_days.filter(
        all_present("average_contaminant", "longitud", "latitud")
    )
    return measurements.withColumnsRenamed({"longitud": "lon", "latitud": "lat"})


def aggregate_by_position(air_days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Sum air measurements per position and union them with each cluster's incident count at its centroid."""
    by_position = _get_air_measurements(air_days).groupBy("lon", "lat")
    air_totals = by_position.agg(
        F.sum("average_contaminant").alias("pollution"),
        count("*").alias("station_days"),
    )
    return union_by_name([air_totals, clusters.select("lon", "lat", "incident_count")])


def score_districts(
    districts: DataFrame,
    position_totals: DataFrame,
    weights: tuple[float, float] = WEIGHTS,
) -> DataFrame:
    """Add risk columns from :func:`aggregate_by_position` output, aggregating districts with the same name together."""

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * col("matches"))

    avg_aq = weighted_sum("pollution") / weighted_sum("station_days")
    by_name = join_points_to_zones(position_totals, districts, "nom").groupBy("nom")
    metrics = by_name.agg(
        avg_aq.alias("avg_aq"), weighted_sum("incident_count").alias("total_incidents")
    )
    return districts.join(metrics, "nom", "left").select(
        "*",
        col("codi_ua").alias("district_code"),
        repair_mojibake(col("nom")).alias("district_name"),
        risk_index("avg_aq", "total_incidents", weights),
    )


def join_to_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Spatially join points to districts, returning one row per point and containing ``district_code``."""
    zones = districts.withColumnRenamed("codi_ua", "district_code")
    return join_points_to_zones(points, zones, "district_code").drop("matches")


def compute_daily_risk(
    districts: DataFrame, air_days: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute the risk index per district code and day, using unclustered incident points."""
    observations = union_by_name(
        [
            _get_air_measurements(air_days).select(
                "lon", "lat", "day", "average_contaminant"
            ),
            points.select("lon", "lat", to_utc_date(col("point_time")).alias("day")),
        ]
    )
    return (
        join_to_districts(observations, districts)
        .groupBy("district_code", "day")
        .agg(
            count_if(isnull("average_contaminant")).alias("incident_points"),
            count("average_contaminant").alias("station_days"),
            avg("average_contaminant").alias("avg_aq"),
        )
        .select("*", risk_index("avg_aq", "incident_points"))
    )


def build_mobility_overview(
    scored_districts: DataFrame, district_flow: DataFrame
) -> DataFrame:
    """Add rail passenger flow to each scored district, in total and per square kilometre of reported area."""
    area_m2 = parse_decimal(col("area"))
    flows = district_flow.select(
        "district_code", "num_stations", "total_passenger_flow"
    )
    return scored_districts.join(flows, "district_code", "left").select(
        *DISTRICT_RISK_COLUMNS,
        zeroifnull("num_stations").alias("num_stations"),
        "total_passenger_flow",
        when(
            area_m2 > 0, try_divide("total_passenger_flow", area_m2 / 1_000_000)
        ).alias("flow_per_km2"),
    )


def build_map_features(
    scored_districts: DataFrame, air_days: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Build the risk map's district, air and incident layers, with a serialized GeoJSON ``feature`` per row."""

    def build_layer(
        df: DataFrame,
        name: str,
        label: Column,
        metric_col: str,
        geometry: Column,
        *extra_cols: str,
    ) -> DataFrame:
        layer_df = df.withColumns(
            {
                "layer": lit(name),
                "label": label,
                "metric": col(metric_col).cast("double"),
            }
        )
        properties = encode_json(struct("layer", "label", "metric", *extra_cols))
        feature = format_string(
            '{"type":"Feature","geometry":%s,"properties":%s}', geometry, properties
        )
        return layer_df.withColumn("feature", feature)

    point = point_to_geojson(col("lon"), col("lat"))
    boundary = shape_to_geojson(col("shape"))
    station_label = format_string(
        "%s (%s)", "nom_estacio", coalesce("contaminant", lit(""))
    )
    layers = [
        build_layer(
            scored_districts,
            "district",
            col("district_name"),
            "risk_index",
            boundary,
            "avg_aq",
            "total_incidents",
        ),
        build_layer(
            _get_air_measurements(air_days),
            "air",
            station_label,
            "average_contaminant",
            point,
        ),
        build_layer(
            clusters,
            "incidents",
            concat_ws(": ", "road", "cause"),
            "incident_count",
            point,
        ),
    ]
    return union_by_name(layers).select(
        "layer", "label", "day", "lon", "lat", "metric", "feature"
    )


def join_air_to_nearby_incidents(
    air_days: DataFrame, points: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Aggregate same-day incident points within ``radius_m`` for each station-day with valid coordinates."""
    station_day_keys = ["day", "nom_estacio"]
    valid_sites = air_days.filter(
        is_valid_lon_lat(col("longitud"), col("latitud"))
    ).select(
        *station_day_keys,
        "average_contaminant",
        col("longitud").alias("site_lon"),
        col("latitud").alias("site_lat"),
    )
    sites, counts = run_concurrently(
        points.sparkSession,
        [
            lambda: materialize(valid_sites),
            lambda: _count_incidents_by_position(points),
        ],
    )
    site_keys = ["day", "site_lon", "site_lat"]
    distinct_sites = sites.select(*site_keys).distinct()
    nearby_stats = (
        aggregate_within_radius(
            distinct_sites,
            counts,
            radius_m,
            on=["day"],
            by="moving_incident",
            totals=["points", "fixed_incidents"],
        )
        .groupBy(*site_keys)
        .agg(
            F.sum("points").alias("nearby_points"),
            (F.sum("fixed_incidents") + count_distinct("moving_incident")).alias(
                "nearby_incidents"
            ),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    return (
        salted_lookup(sites, nearby_stats, site_keys, station_day_keys)
        .fillna(0, ["nearby_points", "nearby_incidents"])
        .select(
            *station_day_keys,
            "average_contaminant",
            "nearby_points",
            "nearby_incidents",
            "nearest_m",
        )
    )


def _count_incidents_by_position(points: DataFrame) -> DataFrame:
    """Pre-aggregate points by day and position so each station-to-position distance is computed only once.

    Only incidents that moved during the day could be double-counted, so only those keep their ID.
    """
    incident_keys = ["day", "incident_id"]
    position_cols = ["lon", "lat"]
    point_counts = materialize(
        points.withColumn("day", to_utc_date(col("point_time")))
        .groupBy(*incident_keys, *position_cols)
        .count()
    )
    moving_incidents = (
        point_counts.groupBy(*incident_keys).count().filter(col("count") > 1)
    )
    moving_incidents = moving_incidents.select(
        *incident_keys, col("incident_id").alias("moving_incident")
    )
    return materialize(
        salted_lookup(point_counts, moving_incidents, incident_keys, position_cols)
        .groupBy("day", *position_cols, "moving_incident")
        .agg(
            F.sum("count").alias("points"),
            count_if(isnull("moving_incident")).alias("fixed_incidents"),
        )
    )
