"""Long-format time-series table for all measurements, with one row per series, timestamp and numeric field."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnan,
    isnotnull,
    lit,
    nullif,
    when,
)

from kerbside.functions.times import utc_month


@dataclass(frozen=True)
class Measurement:
    """Measurement definition: the string ``tags`` that identify a series and the numeric ``fields`` it records."""

    name: str
    tags: tuple[str, ...]
    fields: tuple[str, ...]


TRAFFIC_INCIDENTS = Measurement(
    name="traffic_incidents",
    tags=("incident_id", "road", "cause", "direction"),
    fields=("pk_start", "pk_end", "lat", "lon"),
)
EMISSIONS = Measurement(
    name="emissions",
    tags=("nom_estacio", "municipi", "contaminant", "area_urbana"),
    fields=("average_contaminant", "latitud", "longitud"),
)
_TAGS_SCHEMA = ", ".join(
    f"{tag} string" for tag in (*TRAFFIC_INCIDENTS.tags, *EMISSIONS.tags)
)
LONG_POINT_SCHEMA = (
    "measurement string, series string, point_time timestamp, field_name string, field_value double, "
    f"{_TAGS_SCHEMA}, year_month string"
)


def to_long(
    points: DataFrame, measurement: Measurement, timestamp: Column
) -> DataFrame:
    """Unpivot points to long format, omitting empty tags and null or NaN fields. Tags are also kept as columns."""
    tags = {
        name: nullif(col(name).cast("string"), lit(""))
        for name in sorted(measurement.tags)
    }
    id_cols = {
        "measurement": lit(measurement.name),
        "series": concat_ws(
            ",", *(concat(lit(f"{name}="), value) for name, value in tags.items())
        ),
        "point_time": timestamp,
        "year_month": utc_month(timestamp),
        **tags,
    }
    return (
        points.withColumns(id_cols)
        .unpivot(list(id_cols), list(measurement.fields), "field_name", "field_value")
        .filter(isnotnull("field_value") & ~isnan("field_value"))
    )


def read_range(
    long_df: DataFrame,
    measurement: Measurement,
    start: datetime,
    stop: datetime,
    fields: Sequence[str],
) -> DataFrame:
    """Pivot points in ``[start, stop)`` to one row per series and timestamp. Missing fields are null."""
    first_month, last_month = (
        f"{bound.astimezone(UTC):%Y-%m}"
        for bound in (start, stop - timedelta.resolution)
    )
    filtered = long_df.filter(
        (col("measurement") == measurement.name)
        & col("year_month").between(first_month, last_month)
        & (col("point_time") >= start)
        & (col("point_time") < stop)
        & col("field_name").isin(*fields)
    )
    return filtered.groupBy(*measurement.tags, "point_time").agg(
        *(
            F.max(when(col("field_name") == name, col("field_value"))).alias(name)
            for name in fields
        )
    )
