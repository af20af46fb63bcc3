"""Road incident transformations.

Every poll of the feed resends all listed incidents. A *message* is one incident in one poll; a *point* is one
version of an incident, deduplicated across polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    floor,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    nullif,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from kerbside.functions.numbers import nan_to_null
from kerbside.functions.times import calendar_features, utc_hour, utc_month
from kerbside.operators.rows import (
    all_present,
    contains_any,
    first_error_reason,
    last_per_key,
)
from kerbside.operators.sequences import with_row_index
from kerbside.session import materialize

# The roads that lead into and around the city.
CITY_ROADS = (
    "A-2",
    "AP-7",
    "B-10",
    "B-20",
    "B-23",
    "B-30",
    "C-16",
    "C-31",
    "C-32",
    "C-58",
    "N-II",
)
UNKNOWN_ID = 0

POINT_KEY = ["incident_id", "road", "cause", "direction", "point_time"]
POINT = (
    "incident_id bigint, road string, cause string, direction string, point_time timestamp, pk_start double, "
    "pk_end double, lat double, lon double, description string, day_of_week string, is_weekend int, "
    "road_category string"
)
CLUSTER_SCHEMA = (
    "road string, cause string, incident_count bigint, lat double, lon double"
)


def missing_value_reason() -> Column:
    """Return a message's rejection reason, or null if complete. Empty strings count as present and NaN as missing."""
    return first_error_reason(
        {
            "Missing timestamp": isnull("timestamp"),
            "Missing position": nan_to_null(col("latitude")).isNull()
            | nan_to_null(col("longitude")).isNull(),
            "Missing road": isnull("road"),
            "Missing cause": isnull("cause"),
        }
    )


def is_on_roads(roads: Sequence[str] = CITY_ROADS, exact: bool = False) -> Column:
    """Check whether ``road`` matches any of ``roads``. Matches substrings (``A-2`` in ``A-27``) unless ``exact``."""
    return col("road").isin(*roads) if exact else contains_any(col("road"), roads)


def road_category(road: Column) -> Column:
    """Classify motorways, whose codes start with A, as ``Major`` and all other roads as ``Minor``."""
    return when(road.startswith("A"), "Major").otherwise("Minor")


def versions(
    messages_df: DataFrame,
    arrival: Column,
    predicate: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the point columns from complete messages that match ``predicate`` (city roads by default)."""

    def empty_to_null(name: str) -> Column:
        return nullif(name, lit("")).alias(name)

    valid_df = messages_df.filter(
        is_on_roads() if predicate is None else predicate
    ).filter(missing_value_reason().isNull())
    return valid_df.select(
        col("id").alias("incident_id"),
        "road",
        empty_to_null("cause"),
        empty_to_null("direction"),
        date_trunc("second", "timestamp").alias("point_time"),
        "pk_start",
        "pk_end",
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
        "description",
        arrival.alias("arrival"),
        *by,
    )


def to_points(
    messages_df: DataFrame,
    arrival: Column,
    predicate: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate messages into points, keeping the latest by ``arrival``, and add calendar features.

    The ``by`` columns are added to the deduplication key.
    """
    features = {
        **calendar_features(col("point_time")),
        "road_category": road_category(col("road")),
    }
    return last_per_key(
        versions(messages_df, arrival, predicate, by), [*by, *POINT_KEY], "arrival"
    ).withColumns(features)


def clusters(points_df: DataFrame) -> DataFrame:
    """Compute the point count and centroid per road and cause."""
    return (
        points_df.filter(all_present("cause"))
        .groupBy("road", "cause")
        .agg(
            count("*").alias("incident_count"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
    )


def build_calendar_profile(points_df: DataFrame) -> DataFrame:
    """Compute point and incident counts, mean affected length and top cause by road category, weekday and hour."""
    group_keys = ["road_category", "day_of_week", "hour_of_day", "is_weekend"]
    length_km = nan_to_null(F.abs(col("pk_end") - col("pk_start")))
    # Use grouping sets to count each group's points by cause and by incident in a single pass.
    counts_df = (
        points_df.withColumn("hour_of_day", utc_hour(col("point_time")))
        .groupingSets(
            [[*group_keys, "cause"], [*group_keys, "incident_id"]],
            *group_keys,
            "cause",
            "incident_id",
        )
        .agg(
            (grouping("cause") == 1).alias("per_incident"),
            count("*").alias("points"),
            F.sum(length_km).alias("stretch_km"),
            count(length_km).alias("stretches"),
        )
    )

    def sum_over_incidents(name: str) -> Column:
        return F.sum(when(col("per_incident"), col(name)))

    cause_sort_key = when(isnotnull("cause"), struct(-col("points"), "cause"))
    return counts_df.groupBy(*group_keys).agg(
        sum_over_incidents("points").alias("incident_points"),
        count_if("per_incident").alias("incidents"),
        try_divide(
            sum_over_incidents("stretch_km"), sum_over_incidents("stretches")
        ).alias("mean_stretch_km"),
        min_by("cause", cause_sort_key).alias("top_cause"),
    )


def sessionize_listings(messages_df: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Group each incident's messages into sessions, split by inactivity gaps longer than ``gap_minutes``.

    Messages are grouped into time buckets of ``gap_minutes``, so only the first message in a bucket can start a
    session. The window that numbers sessions has one row per incident and bucket, regardless of message volume.
    """
    gap_micros = gap_minutes * 60_000_000
    bucket_keys = ["incident_id", "period"]
    message_struct = struct("received_at", "msg_id", "road", "cause")
    bucket_stats_df = materialize(
        messages_df.filter(col("id") != UNKNOWN_ID)
        .groupBy(
            col("id").alias("incident_id"),
            floor(unix_seconds("received_at") / (gap_minutes * 60)).alias("period"),
            date_trunc("second", "timestamp").alias("version"),
        )
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            count("*").alias("messages"),
            F.max("level").alias("max_level"),
            F.max(message_struct).alias("last"),
        )
    )
    time_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    incident_window = Window.partitionBy("incident_id").orderBy("period")
    idle_micros = unix_micros("first_seen") - unix_micros(
        lag("last_seen").over(incident_window)
    )
    session_numbers_df = (
        bucket_stats_df.groupBy(*bucket_keys)
        .agg(*time_bounds)
        .withColumn("starts_spell", coalesce(idle_micros > gap_micros, lit(True)))
        .select(
            *bucket_keys,
            count_if("starts_spell")
            .over(incident_window)
            .cast("int")
            .alias("spell_no"),
        )
    )
    return (
        bucket_stats_df.join(session_numbers_df, bucket_keys)
        .groupBy("incident_id", "spell_no")
        .agg(
            *time_bounds,
            F.sum("messages").alias("messages"),
            count_distinct("version").alias("versions"),
            F.max("max_level").alias("max_level"),
            F.max("last")["road"].alias("road"),
            F.max("last")["cause"].alias("cause"),
        )
    )


def summarise_message_batches(
    messages_df: DataFrame, batch_size: int = 10
) -> DataFrame:
    """Split messages into batches of ``batch_size`` in arrival order and summarise each batch."""
    msg_id = col("msg_id")
    message_months_df = messages_df.select(
        msg_id, utc_month(col("timestamp")).alias("month")
    )
    return (
        with_row_index(message_months_df, [], msg_id, "position")
        .groupBy(floor(col("position") / batch_size).alias("batch_no"))
        .agg(
            F.min(msg_id).alias("first_msg_id"),
            F.max(msg_id).alias("last_msg_id"),
            count("*").cast("int").alias("records"),
            (count("*") == batch_size).alias("complete"),
            count_distinct("month").cast("int").alias("event_months"),
        )
    )


def approx_distinct_incidents(
    messages_df: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Count messages and estimate distinct incidents per road, by month and across all months.

    A theta sketch depends only on the set of ids, so duplicate messages do not affect the estimate. It is exact up to
    ``2 ** log2_entries`` ids; beyond that the default has a standard error of 0.8%.
    """
    monthly_df = (
        messages_df.filter(all_present("road", "timestamp") & (col("id") != UNKNOWN_ID))
        .groupBy("road", utc_month(col("timestamp")).alias("month"))
        .agg(
            count("*").alias("messages"),
            theta_sketch_agg("id", log2_entries).alias("ids"),
        )
    )
    return (
        monthly_df.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("road", "period")
        .agg(
            F.sum("messages").alias("messages"),
            theta_sketch_estimate(theta_union_agg("ids", log2_entries)).alias(
                "approx_incidents"
            ),
        )
    )
