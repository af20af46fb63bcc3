"""Rail ridership metrics by time slot, station and district.

Counts come per station (``codigo_estacion``, ``nombre_estacion``) and half-hour slot (``tramo_horario``), as
boardings (``viajeros_subidos``) and alightings (``viajeros_bajados``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    bool_and,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from kerbside.operators.rows import (
    all_present,
    first_per_key,
    nulls_last,
    salted_join,
    share_of_total,
    top_k,
)

STATION_KEY = ["codigo_estacion", "nombre_estacion"]
OUTSIDE_CITY_CODE = "XX"


def flow() -> Column:
    """Return boardings plus alightings, or null if either is null."""
    return col("viajeros_subidos") + col("viajeros_bajados")


def _passenger_aggregates(flow_alias: str = "total_passenger_flow") -> list[Column]:
    return [
        F.sum("viajeros_subidos").alias("total_boardings"),
        F.sum("viajeros_bajados").alias("total_alightings"),
        F.sum(flow()).alias(flow_alias),
    ]


def clean_counts(counts: DataFrame) -> DataFrame:
    """Drop rows with a null station code or name, and remove duplicates from repeated loads."""
    return counts.filter(all_present(*STATION_KEY)).distinct()


def get_latest_load_per_station(loads: DataFrame) -> DataFrame:
    """Return the rows from each station's latest ``ingest_date``, for loads that cover only some stations."""
    latest_dates = loads.groupBy(*STATION_KEY).agg(
        F.max("ingest_date").alias("ingest_date")
    )
    return salted_join(loads, latest_dates, [*STATION_KEY, "ingest_date"])


def peak_slots(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` time slots by passenger count across all stations."""
    slots = counts.groupBy("tramo_horario").agg(
        *_passenger_aggregates("total_passengers")
    )
    return top_k(
        slots,
        k,
        [desc_nulls_last("total_passengers"), asc_nulls_last("tramo_horario")],
        "slot_rank",
    )


def station_usage(counts: DataFrame) -> DataFrame:
    """Compute passenger totals and per-row averages for each station."""
    return counts.groupBy(*STATION_KEY).agg(
        *_passenger_aggregates(),
        avg("viajeros_subidos").alias("avg_boardings_per_slot"),
        avg("viajeros_bajados").alias("avg_alightings_per_slot"),
    )


def order_by_flow_desc() -> list[Column]:
    """Return the sort order for :func:`station_usage` rows: descending flow, with ties broken by code and name."""
    return [desc_nulls_last("total_passenger_flow"), *map(asc, STATION_KEY)]


def top_stations(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by passenger flow."""
    return top_k(
        counts.groupBy(*STATION_KEY).agg(*_passenger_aggregates()),
        k,
        order_by_flow_desc(),
        "station_rank",
    )


def find_station_peaks(counts: DataFrame) -> DataFrame:
    """Return the busiest slot per station code, breaking ties by earliest slot, then station name."""
    slots = counts.groupBy(*STATION_KEY, col("tramo_horario").alias("peak_hour")).agg(
        F.sum(flow()).alias("peak_flow")
    )
    sort_key = nulls_last(-col("peak_flow"), col("peak_hour"), col("nombre_estacion"))
    return first_per_key(slots, ["codigo_estacion"], sort_key)


def assign_district(stations: DataFrame, station_districts: DataFrame) -> DataFrame:
    """Add ``district_code`` by joining on exact station name. Unmatched stations get ``OUTSIDE_CITY_CODE``."""
    return stations.join(station_districts, "nombre_estacion", "left").fillna(
        OUTSIDE_CITY_CODE, ["district_code"]
    )


def compute_district_totals(
    counts: DataFrame, station_districts: DataFrame
) -> DataFrame:
    """Count stations and passengers per city district, pre-aggregating so the join sees one row per station."""
    total_cols = ["total_boardings", "total_alightings", "total_passenger_flow"]
    return (
        assign_district(
            counts.groupBy(*STATION_KEY).agg(*_passenger_aggregates()),
            station_districts,
        )
        .filter(col("district_code") != OUTSIDE_CITY_CODE)
        .groupBy("district_code")
        .agg(
            count_distinct("codigo_estacion").alias("num_stations"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )


def district_flow(
    counts: DataFrame, station_districts: DataFrame, district_names: DataFrame
) -> DataFrame:
    """Return :func:`compute_district_totals` with each district's name and share of total flow."""
    totals = compute_district_totals(counts, station_districts)
    return (
        totals.withColumn(
            "flow_share_pct", F.round(share_of_total(totals, "total_passenger_flow"), 1)
        )
        .join(district_names, "district_code", "left")
        .select("district_code", "district_name", *totals.columns[1:], "flow_share_pct")
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compare each snapshot with the previous one and summarise the changes per station."""
    date_window = Window.orderBy("ingest_date")
    snapshot_dates = (
        snapshots.select("ingest_date")
        .distinct()
        .withColumns(
            {
                "before": lag("ingest_date").over(date_window),
                "after": lead("ingest_date").over(date_window),
            }
        )
    )

    def build_comparison(newer_col: str, older_col: str, is_newer: bool) -> Column:
        return struct(
            col(newer_col).alias("ingest_date"),
            col(older_col).alias("previous_date"),
            lit(is_newer).alias("is_newer"),
        )

    # Each row is compared twice, once on each side. The date lookup has one row per day, so it is safe to broadcast.
    data_cols = [name for name in snapshots.columns if name != "ingest_date"]
    comparisons = array(
        build_comparison("ingest_date", "before", True),
        build_comparison("after", "ingest_date", False),
    )
    row_presence = (
        snapshots.filter(all_present(*STATION_KEY))
        .join(broadcast(snapshot_dates), "ingest_date")
        .select(*data_cols, inline(comparisons))
        .filter(all_present("ingest_date", "previous_date"))
        .groupBy("ingest_date", "previous_date", *data_cols)
        .agg(
            bool_or("is_newer").alias("in_newer"),
            bool_or(~col("is_newer")).alias("in_older"),
        )
    )
    is_added = ~col("in_older")
    is_removed = ~col("in_newer")
    status = (
        when(bool_and(is_added), "added")
        .when(bool_and(is_removed), "removed")
        .when(bool_or(is_added | is_removed), "changed")
        .otherwise("same")
    )
    return row_presence.groupBy("ingest_date", "codigo_estacion", "previous_date").agg(
        status.alias("status"),
        count_if(is_added).alias("added_rows"),
        count_if(is_removed).alias("removed_rows"),
        zeroifnull(F.sum(when(is_added, flow()).when(is_removed, -flow()))).alias(
            "flow_change"
        ),
    )
