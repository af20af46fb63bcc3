"""Per-pollutant reports and the long-format time-series table for air quality and road incidents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.times import utc_midnight
from kerbside.operators import air, timeseries
from kerbside.operators.rows import union_by_name
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.sources.lake import Lake, Table


def pollutant_daily_means(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the daily mean and peak per station and pollutant over the measured hours of the latest payload."""
    return air.compute_pollutant_daily_stats(
        Lake(spark, input_dir, lake_dir).input("air_readings")
    )


def approx_pollutant_percentiles(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute approximate percentiles of hourly concentration per pollutant and month."""
    return air.compute_pollutant_percentiles(
        Lake(spark, input_dir, lake_dir).input("air_readings")
    )


def point_store_fields(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write incident points and daily station readings to one long-format table of tagged numeric fields."""
    points = _rebuild_point_store(Lake(spark, input_dir, lake_dir))
    return points.select(
        "measurement", "series", "point_time", "field_name", "field_value"
    )


def point_range_read(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    measurement: timeseries.Measurement = timeseries.TRAFFIC_INCIDENTS,
    start: datetime = datetime(2025, 5, 1, tzinfo=UTC),
    stop: datetime = datetime(2025, 6, 1, tzinfo=UTC),
    fields: Sequence[str] = ("lat", "lon", "value"),
    refresh: bool = True,
) -> DataFrame:
    """Read selected fields of one measurement over a time range from the point store.

    The table is rebuilt first by default. With ``refresh=False``, it is read as last written by
    :func:`point_store_fields`.
    """
    lake = Lake(spark, input_dir, lake_dir)
    points = _rebuild_point_store(lake) if refresh else _open_point_store(lake).read()
    return timeseries.read_range(points, measurement, start, stop, fields)


def _open_point_store(lake: Lake) -> Table:
    return lake.table(
        "trusted/point_store",
        timeseries.LONG_POINT_SCHEMA,
        ["measurement", "year_month"],
    )


def _rebuild_point_store(lake: Lake) -> DataFrame:
    zone = TrustedZone(lake)
    measurements = [
        timeseries.to_long(
            zone.incident_points(), timeseries.TRAFFIC_INCIDENTS, col("point_time")
        ),
        timeseries.to_long(
            zone.air_days(), timeseries.EMISSIONS, utc_midnight(col("day"))
        ),
    ]
    return _open_point_store(lake).replace(union_by_name(measurements))
