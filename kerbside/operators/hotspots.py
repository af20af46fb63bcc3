"""Grid-based detection of road incident hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, struct

from kerbside.functions.earth import is_valid_lon_lat
from kerbside.operators.components import label_regions
from kerbside.session import materialize

CELLS_PER_DEGREE = 512


def find_hotspots(
    points_df: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Merge adjacent dense grid cells into hotspots and compute summary statistics for each.

    A cell is dense if its point count is at least the mean over occupied cells. Each hotspot is identified by its
    smallest (``cell_x``, ``cell_y``) pair.
    """
    lon = col("lon")
    lat = col("lat")
    cell_keys = ["cell_x", "cell_y"]
    cell_road_stats_df = materialize(
        points_df.filter(is_valid_lon_lat(lon, lat))
        .withColumns(
            {
                "cell_x": floor(lon * cells_per_degree),
                "cell_y": floor(lat * cells_per_degree),
            }
        )
        .groupBy(*cell_keys, "road")
        .agg(
            count("*").alias("points"),
            F.sum(lat).alias("lat_sum"),
            F.sum(lon).alias("lon_sum"),
        )
    )
    cell_counts_df = cell_road_stats_df.groupBy(*cell_keys).agg(
        F.sum("points").alias("points")
    )
    dense_cells_df = cell_counts_df.filter(
        col("points") >= cell_counts_df.select(avg("points")).scalar()
    )
    min_cell = F.min(struct(*cell_keys))
    point_count = F.sum("points")
    return (
        cell_road_stats_df.join(label_regions(dense_cells_df), cell_keys)
        .groupBy("region")
        .agg(
            *(min_cell[name].alias(name) for name in cell_keys),
            count_distinct(*cell_keys).alias("cells"),
            point_count.alias("incident_points"),
            count_distinct("road").alias("roads"),
            (F.sum("lat_sum") / point_count).alias("lat"),
            (F.sum("lon_sum") / point_count).alias("lon"),
        )
        .drop("region")
    )
