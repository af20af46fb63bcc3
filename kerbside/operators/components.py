"""Connected components for graphs and grid cells."""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    posexplode,
    sequence,
    when,
)

from kerbside.operators.rows import salted_lookup
from kerbside.session import materialize, register_module_by_value

register_module_by_value(__name__)

TILE_WIDTH = 256


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges_df`` has the same two columns, with the larger node first. Large-star and small-star steps alternate
    (Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014), so a chain converges in O(log n) iterations.
    """
    edges_df = materialize(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _has_converged(edges_df: DataFrame) -> bool:
    # The graph has converged when every node that points to a root appears in exactly one edge.
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("mentions")
    )
    return degrees_df.where((col("side") == 0) & (col("mentions") > 1)).isEmpty()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return salted_lookup(edges_df, min_neighbours_df, ["root"], ["node"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = salted_lookup(
        edges_df, _get_min_neighbours(edges_df), ["node"], ["root"]
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def label_regions(cells_df: DataFrame, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Label distinct cells (``cell_x``, ``cell_y``) with their connected component, ``region``.

    Cells are adjacent if they share an edge or a corner (8-connectivity). Regions are first labelled within square
    tiles to bound memory per task. Tiles overlap by one cell, and only labels that share a cell in the overlap are
    passed to the graph algorithm.
    """
    tiled_df = cells_df.select("cell_x", "cell_y")
    for axis in "xy":
        tile_indices = sequence(
            *(floor((col(f"cell_{axis}") - overlap) / tile_width) for overlap in (1, 0))
        )
        tiled_df = tiled_df.withColumn(f"tile_{axis}", explode(tile_indices))
    labels_df = materialize(
        tiled_df.groupBy("tile_x", "tile_y")
        .applyInPandas(_label_tile, "cell_x bigint, cell_y bigint, label bigint")
        .groupBy("cell_x", "cell_y")
        .agg(F.min("label").alias("node"), collect_set("label").alias("labels"))
    )
    edges_df = labels_df.select(explode("labels").alias("label"), "node").where(
        col("label") != col("node")
    )
    roots_df = find_connected_components(edges_df.toDF("node", "root"))
    return labels_df.join(roots_df, "node", "left").select(
        "cell_x", "cell_y", coalesce("root", "node").alias("region")
    )


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one tile, labelling each region with its smallest cell's coordinates packed into one integer."""
    unvisited = set(zip(tile["cell_x"].tolist(), tile["cell_y"].tolist()))
    labelled_cells = []
    for seed in sorted(unvisited):
        frontier = [seed] if seed in unvisited else []
        unvisited.discard(seed)
        while frontier:
            x, y = frontier.pop()
            labelled_cells.append((x, y, (seed[0] << 32) + seed[1]))
            neighbours = unvisited.intersection(
                product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
            unvisited -= neighbours
            frontier.extend(neighbours)
    return pd.DataFrame(labelled_cells, columns=["cell_x", "cell_y", "label"])
