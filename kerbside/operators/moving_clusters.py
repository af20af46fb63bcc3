"""Incremental aggregation of incident clusters using running totals.

A new point is added to its cluster's count and coordinate sums. An updated point contributes only its coordinate
deltas. The sums are decimals to avoid floating-point drift over repeated updates. The few outliers, points with a
coordinate too large for those sums, are stored in a separate table and re-aggregated each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from kerbside.functions.times import utc_month
from kerbside.operators.incidents import POINT_KEY, versions
from kerbside.operators.rows import last_per_key, prefilter_by_keys

_COORDINATE_TYPE = "decimal(37, 14)"
_MAX_SUMMABLE_COORDINATE = 1e6
_AXES = ("lat", "lon")
_CLUSTER_KEY = ["road", "cause"]
_TOTAL_COLUMNS = ["incident_count", "lat_sum", "lon_sum"]

CLUSTER_TOTAL_SCHEMA = "road string, cause string, incident_count bigint, lat_sum decimal(38, 14), lon_sum decimal(38, 14)"
POSITION_DELTA_SCHEMA = (
    f"{CLUSTER_TOTAL_SCHEMA}, incident_id bigint, direction string, point_time timestamp, lat double, lon double, arrival bigint, "
    "year_month string"
)
OUTLIER_SCHEMA = "incident_id bigint, road string, cause string, direction string, point_time timestamp, lat double, lon double"


def _is_summable(coordinate: Column) -> Column:
    return F.abs(coordinate) <= _MAX_SUMMABLE_COORDINATE


def positions(messages: DataFrame) -> DataFrame:
    """Return the point key and position of each message that has a cause. The key columns contain no nulls."""
    points = (
        versions(messages, col("msg_id"))
        .filter(isnotnull("cause"))
        .fillna("", ["direction"])
    )
    return points.select(
        *POINT_KEY,
        "lat",
        "lon",
        "arrival",
        utc_month(col("point_time")).alias("year_month"),
    )


def get_latest_positions(batch: DataFrame) -> DataFrame:
    """Return the latest row for each point in a batch of :func:`positions`."""
    return last_per_key(batch, POINT_KEY, "arrival")


def compute_position_deltas(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Return the positions that are new or supersede those in ``history``, with their deltas to the cluster totals."""
    last_known = F.max(struct("arrival", "lat", "lon")).alias("was")
    previous = (
        prefilter_by_keys(history, latest, POINT_KEY).groupBy(POINT_KEY).agg(last_known)
    )

    def to_decimal_or_zero(name: str) -> Column:
        return (
            when(_is_summable(col(name)), col(name)).otherwise(0).cast(_COORDINATE_TYPE)
        )

    def compute_delta(axis: str) -> Column:
        return to_decimal_or_zero(axis) - to_decimal_or_zero(f"was.{axis}")

    is_new = isnull("was")
    return (
        latest.join(previous, POINT_KEY, "left")
        .filter(is_new | (col("arrival") > col("was.arrival")))
        .withColumns(
            {
                "incident_count": is_new.cast("bigint"),
                "lat_sum": compute_delta("lat"),
                "lon_sum": compute_delta("lon"),
            }
        )
    )


def add_up(totals: DataFrame, moved: DataFrame) -> DataFrame:
    """Apply a batch of position deltas to the cluster totals."""
    combined = totals.unionByName(moved.select(totals.columns))
    return combined.groupBy(_CLUSTER_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def keep_strays(strays: DataFrame, moved: DataFrame) -> DataFrame:
    """Return the updated outliers after applying a batch of position changes."""
    unchanged = strays.join(
        prefilter_by_keys(moved, strays, POINT_KEY), POINT_KEY, "left_anti"
    )
    is_outlier = ~(_is_summable(col("lat")) & _is_summable(col("lon")))
    return unchanged.unionByName(moved.filter(is_outlier).select(strays.columns))


def compute_centroids(totals: DataFrame, strays: DataFrame) -> DataFrame:
    """Compute each cluster's incident count and centroid from the running totals and outliers."""
    sums = totals.withColumns(
        {axis: col(f"{axis}_sum").cast("double") for axis in _AXES}
    )
    outliers = strays.select(
        *_CLUSTER_KEY,
        *(when(~_is_summable(col(axis)), col(axis)).alias(axis) for axis in _AXES),
    )
    count = F.sum("incident_count")
    combined = sums.unionByName(outliers, allowMissingColumns=True)
    return combined.groupBy(_CLUSTER_KEY).agg(
        count.alias("incident_count"),
        *((F.sum(axis) / count).alias(axis) for axis in _AXES),
    )
