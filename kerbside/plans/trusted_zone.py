"""Trusted zone table definitions: storage locations and how each table is derived from the landed input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, trunc

from kerbside.functions.times import to_utc_date
from kerbside.operators import air, boundaries, environment, incidents, posts, ridership
from kerbside.operators.rows import (
    first_per_key,
    build_partition_filter,
    prefilter_by_keys,
)
from kerbside.operators.snapshots import get_latest_snapshot
from kerbside.schemas import column_names
from kerbside.session import materialize
from kerbside.sources.lake import Lake

_WEEK_PARTITION_COLUMNS = ["week"]


class StationDayStore:
    """A table of daily per-station aggregates, updated incrementally from batches of air readings.

    A daily mean covers all distinct readings ever received for that day, so these are kept in a narrow history table.
    Each batch reads only the weekly history partitions it has readings for and rewrites only the affected days.
    """

    def __init__(self, lake: Lake, name: str) -> None:
        self.table = lake.upsert_table(
            name, f"{air.STATION_DAY_WITH_COUNTS_SCHEMA}, batch_id bigint", "day"
        )
        self.history = lake.batch_table(
            f"{name}_readings",
            f"{air.DISTINCT_READING_SCHEMA}, week date",
            _WEEK_PARTITION_COLUMNS,
        )

    def add(self, readings_df: DataFrame, batch_id: int) -> None:
        """Recompute and upsert the station-day aggregates affected by a batch of readings."""
        deduped_df = air.deduplicate_readings(
            readings_df, col("reading_id")
        ).withColumn("week", trunc("day", "week"))
        affected_df = self.history.batch(batch_id).replace(deduped_df)
        if batch_id > 0:
            history_df = self.history.before(batch_id).filter(
                build_partition_filter(affected_df, _WEEK_PARTITION_COLUMNS)
            )
            history_df = prefilter_by_keys(history_df, affected_df, air.STATION_DAY_KEY)
            affected_df = first_per_key(
                affected_df.unionByName(history_df), ["content"], "arrival"
            )
        daily_df = air.station_days(affected_df).withColumn("batch_id", lit(batch_id))
        self.table.upsert(daily_df, air.STATION_DAY_KEY, "batch_id")


class TrustedZone:
    """Access to the trusted tables. Each is read from the lake if published, otherwise derived from the input."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.passenger_table = lake.table("trusted/passenger_volume")
        self.indicator_table = lake.table("trusted/environmental_indicators")
        self.boundary_table = lake.table("trusted/admin_boundaries")
        self.post_table = lake.table("trusted/posts")
        self.point_table = lake.upsert_table(
            "trusted/incident_points",
            f"{incidents.POINT}, arrival bigint, day date",
            "day",
        )
        self.station_days = StationDayStore(lake, "trusted/air_days")

    def newest(self, name: str) -> DataFrame:
        """Return the latest landed snapshot of an input table."""
        return get_latest_snapshot(self.lake.input(name))

    def passenger_volume(self) -> DataFrame:
        """Return the cleaned passenger counts from the latest snapshot."""
        return self.passenger_table.read_or(
            lambda: ridership.clean_counts(self.newest("passenger_volume"))
        )

    def indicators(self) -> DataFrame:
        """Return the cleaned environmental indicators from the latest snapshot."""
        return self.indicator_table.read_or(
            lambda: environment.clean_indicators(
                self.newest("environmental_indicators")
            )
        )

    def districts(self) -> DataFrame:
        """Return the valid district boundaries, with ``shape`` coordinates in degrees."""

        def derive_from_input() -> DataFrame:
            valid_df = boundaries.clean_and_validate_shapes(
                self.newest("admin_boundaries")
            ).filter(isnull("error"))
            return materialize(boundaries.to_districts(valid_df))

        return self.boundary_table.read_or(derive_from_input)

    def posts(self) -> DataFrame:
        """Return one cleaned row per social post."""
        return self.post_table.read_or(
            lambda: posts.clean_posts(self.lake.input("posts"))
        )

    def incident_points(self) -> DataFrame:
        """Return one row per version of each incident on the city's roads."""

        def derive_from_input() -> DataFrame:
            return incidents.to_points(self.lake.input("road_incidents"), col("msg_id"))

        return self.point_table.read_or(derive_from_input).select(
            column_names(incidents.POINT)
        )

    def upsert_incident_points(self, messages_df: DataFrame) -> None:
        """Upsert messages into the incident point table. The operation is idempotent and order-independent."""
        points_df = incidents.to_points(messages_df, col("msg_id")).withColumn(
            "day", to_utc_date(col("point_time"))
        )
        self.point_table.upsert(points_df, incidents.POINT_KEY, "arrival")

    def air_days(self) -> DataFrame:
        """Return the mean pollution level per station and day."""

        def derive_from_input() -> DataFrame:
            return air.station_days(
                air.deduplicate_readings(
                    self.lake.input("air_readings"), col("reading_id")
                )
            )

        return self.station_days.table.read_or(derive_from_input).select(
            column_names(air.STATION_DAY_SCHEMA)
        )
