"""Air quality transformations. A *reading* holds 24 hourly values for one station, pollutant and day, as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    count,
    explode,
    isnotnull,
    min_by,
    percentile_approx,
    size,
    when,
)

from kerbside.functions.numbers import (
    array_mean,
    array_sum,
    parse_decimal,
    parse_decimals,
)
from kerbside.functions.text import fingerprint
from kerbside.functions.times import month_key, parse_day
from kerbside.operators.rows import last_per_key
from kerbside.schemas import HOUR_COLUMNS

STATION_DAY_KEY = ["day", "nom_estacio"]
_METADATA_SCHEMA = (
    "latitud double, longitud double, contaminant string, unitats string, municipi string, area_urbana string, "
    "codi_eoi string"
)
STATION_DAY_SCHEMA = (
    f"day date, nom_estacio string, average_contaminant double, {_METADATA_SCHEMA}"
)
STATION_DAY_WITH_COUNTS_SCHEMA = (
    f"{STATION_DAY_SCHEMA}, readings bigint, complete_readings bigint"
)
DISTINCT_READING_SCHEMA = f"day date, nom_estacio string, content binary, mean double, {_METADATA_SCHEMA}, arrival bigint"

_COORDINATE_COLUMNS = ["latitud", "longitud"]
_LABEL_COLUMNS = ["contaminant", "unitats", "municipi", "area_urbana", "codi_eoi"]


def reading_mean(
    hour_cols: Sequence[str] = HOUR_COLUMNS, skip_missing: bool = False
) -> Column:
    """Return the mean of a reading's hourly values. Null if any is missing, unless ``skip_missing`` is set."""
    values = parse_decimals(array(*hour_cols))
    return (
        array_mean(array_compact(values))
        if skip_missing
        else array_sum(values) / len(hour_cols)
    )


def _filter_valid_station_days(readings_df: DataFrame) -> DataFrame:
    parsed_df = readings_df.withColumn("day", parse_day(col("data")))
    return parsed_df.filter(isnotnull("day") & (col("nom_estacio") != ""))


def deduplicate_readings(
    readings_df: DataFrame, arrival: Column, skip_missing: bool = False
) -> DataFrame:
    """Deduplicate readings that have a valid day and station, keeping the earliest ``arrival``.

    Readings are duplicates if all their string columns match. Hourly values are reduced to a hash and a mean to keep
    the shuffled rows narrow.
    """
    string_cols = [name for name, dtype in readings_df.dtypes if dtype == "string"]
    projected_df = _filter_valid_station_days(readings_df).select(
        *STATION_DAY_KEY,
        fingerprint(*string_cols).alias("content"),
        reading_mean(skip_missing=skip_missing).alias("mean"),
        *(parse_decimal(col(name)).alias(name) for name in _COORDINATE_COLUMNS),
        *_LABEL_COLUMNS,
        arrival.alias("arrival"),
    )
    return projected_df.groupBy(*projected_df.drop("arrival").columns).agg(
        F.min("arrival").alias("arrival")
    )


def station_days(
    deduplicated_df: DataFrame, keys: Sequence[str] = STATION_DAY_KEY
) -> DataFrame:
    """Average the output of :func:`deduplicate_readings` per station and day.

    Each metadata column takes its first non-null value in arrival order. Pollutants are averaged together unless
    ``contaminant`` is added to the keys.
    """
    metadata_cols = [
        name for name in [*_COORDINATE_COLUMNS, *_LABEL_COLUMNS] if name not in keys
    ]
    return deduplicated_df.groupBy(*keys).agg(
        avg("mean").alias("average_contaminant"),
        *(
            min_by(name, when(isnotnull(name), col("arrival"))).alias(name)
            for name in metadata_cols
        ),
        count("*").alias("readings"),
        count("mean").alias("complete_readings"),
    )


def get_latest_hourly_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading per day, station and pollutant. Invalid values in the ``hours`` array are null."""
    keys = [*STATION_DAY_KEY, "contaminant"]
    hours = parse_decimals(array(*HOUR_COLUMNS)).alias("hours")
    return last_per_key(
        _filter_valid_station_days(readings_df).select(
            *keys, "unitats", "reading_id", hours
        ),
        keys,
        "reading_id",
    )


def compute_pollutant_daily_stats(readings_df: DataFrame) -> DataFrame:
    """Compute the mean, maximum and peak hour per day, station and pollutant, ignoring missing hours."""
    valid_values = array_compact("hours")
    max_value = array_max("hours")
    return get_latest_hourly_readings(readings_df).select(
        *STATION_DAY_KEY,
        "contaminant",
        "unitats",
        size(valid_values).alias("valid_hours"),
        array_mean(valid_values).alias("mean_value"),
        max_value.alias("max_value"),
        array_position("hours", max_value).cast("int").alias("peak_hour"),
    )


def compute_pollutant_percentiles(
    readings_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 of hourly values per pollutant and month, with relative rank error ``1 / accuracy``."""
    values_df = (
        get_latest_hourly_readings(readings_df.filter(isnotnull("contaminant")))
        .select("contaminant", month_key(col("day")).alias("year_month"), "hours")
        .select(
            "contaminant", "year_month", explode(array_compact("hours")).alias("value")
        )
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx("value", list(quantiles.values()), accuracy)
    return values_df.groupBy("contaminant", "year_month").agg(
        count("*").alias("hours"),
        F.max("value").alias("max_value"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
