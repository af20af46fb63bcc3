"""Point-in-polygon join implemented as an equi-join on grid cells. Points have ``lon`` and ``lat`` columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from kerbside.functions.earth import is_valid_lon_lat
from kerbside.functions.evaluation import evaluate_once, bind_value
from kerbside.functions.geometry import consecutive_pairs
from kerbside.operators.rows import salted_join
from kerbside.session import materialize

# On average an edge spans at most three bands and two grid columns, so an index of this many edges stays under 200 MB.
MAX_BROADCAST_EDGES = 100_000

_EDGES_PER_BAND = 4
_CELL_KEY = ["_band", "_column"]


def join_points_to_zones(
    points: DataFrame,
    zones: DataFrame,
    label_col: str,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Join each point to every non-null ``label_col`` value whose zones strictly contain it.

    ``zones`` needs a ``shape`` of closed rings and is evaluated twice. Points on an edge or in a hole do not match.
    ``matches`` counts the containing zones that share the label.

    Zones are split into latitude bands a few edges high, so a point is tested only against the edges in its band,
    regardless of zone complexity. Up to ``max_broadcast_edges``, the index is broadcast to avoid shuffling the points.
    """
    edges = _extract_zone_edges(zones.filter(isnotnull(label_col)), label_col)
    edge_stats = edges.agg(
        count("*").alias("edges"),
        (_EDGES_PER_BAND * avg(col("y2") - col("y1"))).alias("band_height"),
        F.max(col("east") - col("west")).alias("column_width"),
    ).first()
    band_height = edge_stats.band_height or 1.0
    column_width = edge_stats.column_width or 1.0

    def to_band(y: Column) -> Column:
        return floor(y / band_height)

    def to_grid_column(x: Column) -> Column:
        return floor(x / column_width)

    bands = explode(sequence(to_band(col("y1")), to_band(col("y2"))))
    grid_columns = explode(
        sequence(to_grid_column(col("west")), to_grid_column(col("east")))
    )
    index = _build_spatial_index(
        edges.withColumn("_band", bands).withColumn("_column", grid_columns),
        label_col,
        band_height,
    )
    lon, lat = col("lon"), col("lat")
    binned_points = points.filter(is_valid_lon_lat(lon, lat)).withColumns(
        {"_band": to_band(lat), "_column": to_grid_column(lon)}
    )
    if edge_stats.edges <= max_broadcast_edges:
        candidates = binned_points.join(broadcast(index), _CELL_KEY)
    else:
        candidates = salted_join(materialize(binned_points), index, _CELL_KEY)
    in_edge_free_interval = (lon > col("_clear_from")) & (lon < col("_clear_to"))
    rings = col("_rings")
    matches = when(rings.isNull(), col("_clear_matches")).otherwise(
        _containing_zones(rings, lon, lat)
    )
    return (
        candidates.filter((lon > col("_west")) & (lon < col("_east")))
        .withColumn("_rings", when(~in_edge_free_interval, rings))
        .select(*points.columns, label_col, evaluate_once(matches).alias("matches"))
        .filter(col("matches") > 0)
    )


def _build_spatial_index(
    binned_edges: DataFrame, label_col: str, band_height: float
) -> DataFrame:
    """Build one index row per grid cell and label, holding each ring's edges and their longitude bounds.

    ``_clear_from`` and ``_clear_to`` bound the edge-free interval around the band's midpoint. All points in it lie
    in the same zones, so the match count is precomputed and most points skip the point-in-polygon test.
    """
    edges = flatten("_rings.edges")
    mid_lon = (col("_west") + col("_east")) / 2
    lon_bounds = [F.min("_west").alias("_west"), F.max("_east").alias("_east")]
    edge_free_interval = {
        "_clear_from": array_max(
            F.filter(edges, lambda edge: edge["_west"] <= mid_lon)["_east"]
        ),
        "_clear_to": array_min(
            F.filter(edges, lambda edge: edge["_east"] >= mid_lon)["_west"]
        ),
        "_clear_matches": _containing_zones(
            col("_rings"), mid_lon, (col("_band") + 0.5) * band_height
        ),
    }
    return (
        binned_edges.withColumns(
            {"_west": least("x1", "x2"), "_east": greatest("x1", "x2")}
        )
        .repartition(*_CELL_KEY, label_col)
        .groupBy(*_CELL_KEY, label_col, "polygon", "ring_no")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2", "_west", "_east")).alias(
                "edges"
            ),
            *lon_bounds,
        )
        .groupBy(*_CELL_KEY, label_col)
        .agg(
            collect_list(struct("polygon", "ring_no", "edges")).alias("_rings"),
            *lon_bounds,
        )
        .withColumns(edge_free_interval)
    )


def _extract_zone_edges(zones: DataFrame, label_col: str) -> DataFrame:
    """Explode zones into one row per edge, oriented south to north, with its ring's longitude bounds."""
    start, end = col("start"), col("end")
    is_northward = start["y"] <= end["y"]
    low = when(is_northward, start).otherwise(end)
    high = when(is_northward, end).otherwise(start)
    ring_cols = [label_col, "polygon", "ring_no", "west", "east"]
    return (
        zones.select(label_col, "shape", monotonically_increasing_id().alias("zone"))
        .select(label_col, "zone", posexplode("shape").alias("polygon_no", "rings"))
        .select(
            label_col,
            struct("zone", "polygon_no").alias("polygon"),
            posexplode("rings").alias("ring_no", "ring"),
        )
        .withColumns({"west": array_min("ring.x"), "east": array_max("ring.x")})
        .select(*ring_cols, inline(consecutive_pairs(col("ring"))))
        .select(
            *ring_cols,
            low["x"].alias("x1"),
            low["y"].alias("y1"),
            high["x"].alias("x2"),
            high["y"].alias("y2"),
        )
    )


def _containing_zones(rings: Column, x: Column, y: Column) -> Column:
    def toggle_on_crossing(is_inside: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            when(~y.between(y1, y2), is_inside)
            .when(cross_product > 0, is_inside != (y < y2))
            .when(
                (cross_product < 0) | ~x.between(edge["_west"], edge["_east"]),
                is_inside,
            )
        )

    def contains_point(ring: Column) -> Column:
        # Ray casting to the east with the even-odd rule. A point on an edge yields null, which counts as outside an
        # outer ring and as inside a hole.
        return coalesce(
            aggregate(ring["edges"], lit(False), toggle_on_crossing),
            ring["ring_no"] > 0,
        )

    def count_zones(containing_rings: Column) -> Column:
        holes = F.filter(containing_rings, lambda ring: ring["ring_no"] > 0)
        return size(
            array_distinct(
                array_except(containing_rings["polygon"], holes["polygon"])["zone"]
            )
        )

    return bind_value(F.filter(rings, contains_point), count_zones)
