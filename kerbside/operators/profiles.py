"""Cluster stations by their hourly ridership profiles.

Uses k-means, initialised from the part of the day in which each station peaks instead of from random centroids. The
result is deterministic, cluster IDs keep their meaning across runs, and the fit can only improve on the initial
assignment. Each iteration is one aggregation that returns four centroids.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    get,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    regexp_extract,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from kerbside.functions.evaluation import evaluate_once
from kerbside.functions.numbers import array_sum
from kerbside.operators.quality import MAX_PLAUSIBLE_COUNT
from kerbside.operators.ridership import flow
from kerbside.session import materialize

Centroids = dict[int, list[float]]

# The first hour of the morning, midday, evening and night.
DAY_PARTS = (0, 11, 16, 20)
_HOURS = range(24)
# Squared distances below this are rounding error between a centroid and the identical profiles it averages.
_SQUARED_DISTANCE_EPSILON = 1e-24


def build_hourly_profiles(counts: DataFrame) -> DataFrame:
    """Compute each station's ``total_flow``, ``profile`` of 24 hourly shares and ``busiest_hour``."""
    is_plausible = least("viajeros_subidos", "viajeros_bajados") >= 0
    is_plausible &= (
        greatest("viajeros_subidos", "viajeros_bajados") <= MAX_PLAUSIBLE_COUNT
    )
    hour = regexp_extract("tramo_horario", r"\A([01][0-9]|2[0-3]):", 1).try_cast("int")
    flows = (
        counts.filter(is_plausible)
        .select("codigo_estacion", hour.alias("hour"), flow().alias("flow"))
        .dropna()
    )
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda h: zeroifnull(try_element_at("by_hour", h)) / col("total_flow"),
    )
    return (
        flows.groupBy("codigo_estacion", "hour")
        .agg(F.sum("flow").alias("flow"))
        .groupBy("codigo_estacion")
        .agg(
            F.sum("flow").alias("total_flow"),
            min_by("hour", struct(-col("flow"), "hour")).alias("busiest_hour"),
            map_from_entries(collect_list(struct("hour", "flow"))).alias("by_hour"),
        )
        .filter(col("total_flow") > 0)
        .select(
            "codigo_estacion", "total_flow", "busiest_hour", shares.alias("profile")
        )
    )


def cluster_profiles(profiles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Add each station's ``cluster``, the cluster centroid as ``mean_profile`` and the ``distance`` to it.

    Iteration stops when the fraction of stations closer to another cluster's centroid is at most ``tolerance``.
    """
    profiles = materialize(profiles)
    cluster = (
        size(F.filter(lit(list(DAY_PARTS)), lambda start: start <= col("busiest_hour")))
        - 1
    )
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    while centroids:
        nearest = _nearest_centroid(_reseed_empty_clusters(profiles, centroids))[
            "cluster"
        ]
        next_centroids, reassigned_fraction = _update_centroids(
            profiles, cluster, nearest
        )
        if reassigned_fraction <= tolerance and len(next_centroids) <= len(centroids):
            break
        cluster, centroids = nearest, next_centroids
    return (
        profiles.withColumn("cluster", cluster)
        .withColumn("mean_profile", _as_map(centroids)[col("cluster").cast("string")])
        .withColumn("distance", sqrt(_squared_distance(col("mean_profile"))))
    )


def _as_map(centroids: Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "map<string, array<double>>")


def _squared_distance(centroid: Column) -> Column:
    return array_sum(zip_with("profile", centroid, lambda a, b: F.pow(a - b, 2)))


def _nearest_centroid(centroids: Centroids) -> Column:
    def compute_distance(entry: Column) -> Column:
        return struct(
            _squared_distance(entry["value"]).alias("squared"),
            entry["key"].cast("int").alias("cluster"),
        )

    return array_min(transform(map_entries(_as_map(centroids)), compute_distance))


def _update_centroids(
    profiles: DataFrame, old_cluster: Column, new_cluster: Column
) -> tuple[Centroids, float]:
    """Return the centroids of the new cluster assignment and the fraction of stations reassigned."""
    clusters = (
        profiles.withColumn("cluster", evaluate_once(new_cluster))
        .groupBy("cluster")
        .agg(
            array(*(avg(get("profile", hour)) for hour in _HOURS)).alias("mean"),
            count("*").alias("stations"),
            count_if(col("cluster") != old_cluster).alias("moved"),
        )
        .collect()
    )
    station_count = sum(row.stations for row in clusters)
    return {row.cluster: row.mean for row in clusters}, sum(
        row.moved for row in clusters
    ) / max(station_count, 1)


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    reseeded = dict(centroids)
    for empty_cluster in sorted(set(range(len(DAY_PARTS))) - set(centroids)):
        squared_distance, profile = profiles.agg(
            F.max(struct(_nearest_centroid(reseeded)["squared"], "profile"))
        ).first()[0]
        if squared_distance < _SQUARED_DISTANCE_EPSILON:
            break
        reseeded[empty_cluster] = profile
    return reseeded
