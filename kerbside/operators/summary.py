"""Dashboard summary metrics, as one row of three structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
    when,
)

from kerbside.operators.environment import BASE_YEAR, END_YEAR
from kerbside.operators.rows import nulls_last


def passenger_metrics(station_usage: DataFrame, peak_slots: DataFrame) -> Column:
    """Return a struct with station and passenger totals, the busiest station and the peak time slot."""
    flow = col("total_passenger_flow")
    sort_key = nulls_last(-flow, col("codigo_estacion"), col("nombre_estacion"))
    peak = peak_slots.agg(
        min_by(struct("tramo_horario", "total_passengers"), "slot_rank")
    ).scalar()
    station_metrics = station_usage.agg(
        count_distinct("codigo_estacion").alias("total_stations"),
        F.sum(flow).alias("total_daily_passengers"),
        min_by("nombre_estacion", sort_key).alias("busiest_station"),
        F.max(flow).alias("busiest_station_flow"),
    )
    return _as_struct(
        station_metrics,
        system_peak_hour=peak["tramo_horario"],
        peak_hour_passengers=peak["total_passengers"],
    )


def environmental_metrics(
    co2_trends: DataFrame,
    energy_mix: DataFrame,
    investment_return: DataFrame,
    base_year: int = BASE_YEAR,
    end_year: int = END_YEAR,
) -> Column:
    """Return a struct of carbon intensity, electrification and investment metrics across all operators."""

    def avg_for_year(year: int, name: str) -> Column:
        return avg(when(col("year") == year, col(name)))

    yearly_intensity = co2_trends.groupBy("year").agg(
        avg("co2_intensity").alias("intensity")
    )
    reduction = avg_for_year(base_year, "intensity") - avg_for_year(
        end_year, "intensity"
    )
    co2_metrics = yearly_intensity.agg(
        F.max("year").alias("latest_year"),
        max_by("intensity", "year").alias("latest_co2_intensity"),
        reduction.alias(f"co2_reduction_{base_year}_{end_year}"),
    )
    # Sum as decimals: a floating-point total just below an integer would be off by one after truncation to bigint.
    total_investment = F.sum(
        col("environmental_investment").try_cast("decimal(28, 9)")
    ).try_cast("bigint")
    return _as_struct(
        co2_metrics,
        **{
            f"electric_percentage_{end_year}": energy_mix.agg(
                avg_for_year(end_year, "electric_percentage")
            ).scalar()
        },
        total_environmental_investment=investment_return.agg(total_investment).scalar(),
    )


def spatial_metrics(district_flow: DataFrame) -> Column:
    """Return a struct with the number of districts that have stations, and the busiest district and its flow."""
    flow = col("total_passenger_flow")
    district_count = count("*")
    busiest_district = min_by("district_name", nulls_last(-flow, col("district_code")))
    return _as_struct(
        district_flow.agg(
            district_count.alias("districts_with_stations"),
            when(district_count > 0, busiest_district)
            .otherwise("N/A")
            .alias("busiest_district"),
            when(district_count > 0, F.max(flow))
            .otherwise(0)
            .alias("busiest_district_flow"),
        )
    )


def _as_struct(single_row_df: DataFrame, **extra_cols: Column) -> Column:
    return single_row_df.withColumns(extra_cols).select(struct("*")).scalar()
