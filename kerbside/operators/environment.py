"""Annual energy use, carbon intensity and environmental investment of rail operators.

Intensity is in grams of CO2 per traffic unit and investment in thousands of euros. A year that was restated
with different figures has one row per version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import nan_to_null, percent, percent_change
from kerbside.operators.rows import all_present, nulls_last
from kerbside.operators.sequences import with_previous
from kerbside.schemas import INDICATOR_COLUMNS

BASE_YEAR = 2013
END_YEAR = 2019

INTENSITY = "intensidad_carbono_g_co2_ut"
INVESTMENT = "gastos_inversiones_ambientales_euros"
ELECTRIC = "gwh_traccion_electrica"
DIESEL = "gwh_l_diesel"


def clean_indicators(indicators: DataFrame) -> DataFrame:
    """Replace NaN with null, and drop duplicates and rows without a year."""
    valid_df = indicators.filter(all_present("year"))
    return valid_df.withColumns(
        {name: nan_to_null(col(name)) for name in INDICATOR_COLUMNS}
    ).distinct()


def _with_previous_year(
    series_df: DataFrame, by: str, tiebreaker_col: str, values: Mapping[str, Column]
) -> DataFrame:
    sort_key = nulls_last(col("year"), col("co2_intensity"), col(tiebreaker_col))
    return with_previous(series_df, [by], sort_key, values)


def co2_trends(indicators: DataFrame, by: str = "operator_id") -> DataFrame:
    """Compute the row-over-row percentage change in intensity and energy, forward-filling nulls for the comparison."""
    intensity = col("co2_intensity")
    energy = col("total_energy_gwh")
    series_df = indicators.select(
        by,
        "year",
        col(INTENSITY).alias("co2_intensity"),
        col("gwh_total").alias("total_energy_gwh"),
    )

    def compute_pct_change(value: Column, prev_col: str) -> Column:
        return (try_divide(coalesce(value, prev_col), prev_col) - 1) * 100

    lag_cols = {"last_intensity": intensity, "last_energy": energy}
    return _with_previous_year(series_df, by, "total_energy_gwh", lag_cols).select(
        *series_df.columns,
        (intensity * energy * 1_000_000).alias("estimated_total_co2_kg"),
        compute_pct_change(intensity, "last_intensity").alias(
            "co2_intensity_change_pct"
        ),
        compute_pct_change(energy, "last_energy").alias("energy_change_pct"),
    )


def energy_mix(indicators: DataFrame) -> DataFrame:
    """Compute electric and diesel energy as percentages of the reported total."""
    total = col("gwh_total")
    return indicators.select(
        "operator_id",
        "year",
        ELECTRIC,
        DIESEL,
        total,
        "intensidad_energetica_wh_ut",
        F.round(percent(col(ELECTRIC), total), 2).alias("electric_percentage"),
        F.round(percent(col(DIESEL), total), 2).alias("diesel_percentage"),
    )


def compute_investment_return(
    indicators: DataFrame, by: str = "operator_id"
) -> DataFrame:
    """Compute the intensity reduction from the previous row, both absolute and per million invested.

    The earliest year of each series has no baseline and is excluded.
    """
    investment = col("environmental_investment")
    series_df = indicators.select(
        by,
        "year",
        col(INVESTMENT).alias("environmental_investment"),
        col(INTENSITY).alias("co2_intensity"),
    )
    first_year_df = series_df.groupBy(by).agg(F.min("year").alias("year"))
    reduction = col("previous.co2_intensity") - col("co2_intensity")
    reduction_per_million = when(
        (reduction > 0) & (investment > 0),
        try_divide(reduction, investment) * 1_000_000,
    )
    return (
        _with_previous_year(
            series_df,
            by,
            "environmental_investment",
            {"previous": struct("co2_intensity")},
        )
        .join(first_year_df, [by, "year"], "left_anti")
        .select(
            *series_df.columns,
            F.round(reduction, 2).alias("co2_reduction"),
            F.round(reduction_per_million, 4).alias(
                "co2_reduction_per_million_invested"
            ),
        )
    )


def compute_total_change(indicators: DataFrame, mix_year: int = END_YEAR) -> DataFrame:
    """Compute each operator's intensity change from its first row to its last, and its energy mix in ``mix_year``."""
    sort_key = nulls_last(col("year"), col(INTENSITY))
    first_intensity = min_by(INTENSITY, sort_key)
    last_intensity = max_by(INTENSITY, sort_key)
    mix_filter = (col("year") == mix_year) & all_present(ELECTRIC, DIESEL)
    electric, diesel = (
        F.sum(when(mix_filter, col(name))) for name in (ELECTRIC, DIESEL)
    )
    return indicators.groupBy("operator_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        first_intensity.alias("first_intensity"),
        last_intensity.alias("last_intensity"),
        percent_change(last_intensity, first_intensity).alias("total_change_pct"),
        F.round(percent(electric, electric + diesel), 1).alias("electric_share_pct"),
        F.round(percent(diesel, electric + diesel), 1).alias("diesel_share_pct"),
    )
