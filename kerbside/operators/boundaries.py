"""District boundaries, ingested as strings with a code (``codi_ua``), a name (``nom``) and a geometry in UTM metres."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    flatten,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from kerbside.functions import geometry
from kerbside.functions.crossings import is_tangled, is_self_intersecting
from kerbside.functions.earth import utm_to_lon_lat
from kerbside.functions.evaluation import evaluate_once
from kerbside.functions.numbers import array_mean, parse_decimal
from kerbside.functions.text import fingerprint, repair_mojibake
from kerbside.operators.rebuild import rebuild_shapes
from kerbside.operators.rows import first_error_reason
from kerbside.schemas import BOUNDARY_ATTRIBUTES
from kerbside.session import materialize

# Placeholders left by missing values when a whole table is cast to strings without null handling.
NULL_STRINGS = ("None", "nan")
SELF_INTERSECTION_ERROR = "A ring crosses, touches or retraces itself"


def _clean_attribute(name: str) -> Column:
    return when(~col(name).isin(*NULL_STRINGS), col(name))


def _deduplicate_and_parse_shapes(boundaries_df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as ``copies`` and the parsed WKT as ``shape``."""
    deduplicated_df = boundaries_df.groupBy(*boundaries_df.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated_df.withColumn(
        "shape", evaluate_once(geometry.parse_wkt(col("geometry_wkt")))
    )


def build_validity_report(boundaries_df: DataFrame) -> DataFrame:
    """Report the geometry defects of each distinct row, before any repair.

    A ring counts as at most one of ``short`` (too few vertices), ``flat`` (collinear) and ``crossing``
    (self-intersecting), in that order of precedence. It may also be ``open`` (unclosed).
    """

    def classify_defect(ring: Column) -> Column:
        degenerate = when(geometry.has_too_few_vertices(ring), "short").when(
            geometry.is_collinear(ring), "flat"
        )
        return degenerate.when(is_self_intersecting(ring), "crossing")

    def count_defects(defect_type: str) -> Column:
        return array_size(
            F.filter("faults", lambda defect: defect == defect_type)
        ).alias(f"{defect_type}_rings")

    rings = flatten("shape")
    defects = concat(
        transform(rings, lambda ring: when(geometry.is_open(ring), "open")),
        transform(transform(rings, geometry.tidy_ring), classify_defect),
    )
    return (
        _deduplicate_and_parse_shapes(boundaries_df)
        .withColumn("faults", evaluate_once(array_compact(defects)))
        .select(
            "ingest_date",
            "codi_ua",
            isnotnull("shape").alias("readable"),
            array_size(rings).alias("rings"),
            *map(count_defects, ("open", "short", "flat", "crossing")),
            array_size("faults").eqNullSafe(0).alias("is_valid"),
        )
    )


def clean_and_validate_shapes(boundaries_df: DataFrame) -> DataFrame:
    """Clean the geometry of each distinct row. Adds ``copies``, ``shape``, ``repaired`` and, if invalid, ``error``."""
    cleaned_df = _deduplicate_and_parse_shapes(boundaries_df).withColumn(
        "tidy", evaluate_once(geometry.clean_shape(col("shape")))
    )
    updates = {"repaired": col("tidy") != col("shape"), "shape": col("tidy")}
    return (
        cleaned_df.withColumns(updates)
        .drop("tidy")
        .withColumn("error", evaluate_once(_shape_error()))
    )


@cache
def _shape_error() -> Column:
    # Cached because building this expression takes on the order of a thousand JVM calls.
    return first_error_reason(
        {
            "Missing shape": isnull("geometry_wkt"),
            "Unreadable shape": isnull("shape"),
            "The shape encloses nothing": size("shape") == 0,
            SELF_INTERSECTION_ERROR: exists(flatten("shape"), is_tangled),
        }
    )


def rebuild_invalid_shapes(validated_df: DataFrame) -> DataFrame:
    """Rebuild and revalidate invalid polygons from :func:`clean_and_validate_shapes`. Adds ``rebuilt``.

    A polygon is invalid if its rings self-intersect, cross each other, share an edge or are incorrectly nested.
    """
    has_self_intersection = col("error").eqNullSafe(SELF_INTERSECTION_ERROR)
    is_candidate = has_self_intersection | (
        isnull("error") & (size(flatten("shape")) > 1)
    )
    flagged_df = materialize(
        validated_df.withColumns(
            {"doubtful": is_candidate, "serial": monotonically_increasing_id()}
        )
    )
    rebuilt_df = rebuild_shapes(
        flagged_df.filter("doubtful").select(col("serial").alias("shape_id"), "shape")
    )
    is_rebuilt = col("rebuilt")
    shape = when(
        is_rebuilt, coalesce("valid_shape", array().cast(geometry.SHAPE_SCHEMA))
    ).otherwise(col("shape"))
    revalidated_df = (
        flagged_df.filter("doubtful")
        .join(rebuilt_df.toDF("serial", "valid_shape", "same_rings"), "serial", "left")
        .withColumn("rebuilt", has_self_intersection | ~col("same_rings"))
        .withColumns({"shape": shape, "repaired": col("repaired") | is_rebuilt})
        .withColumn("error", evaluate_once(_shape_error()))
        .drop("valid_shape", "same_rings")
    )
    unchanged_df = flagged_df.filter(~col("doubtful")).withColumn("rebuilt", lit(False))
    return unchanged_df.unionByName(revalidated_df).drop("doubtful", "serial")


def to_districts(validated_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Reproject validated geometries to lon/lat and add WKT, counts and bounds. Keeps ``shape`` for spatial joins."""
    shape = col("shape")
    reprojected_df = validated_df.withColumn(
        "degrees", evaluate_once(utm_to_lon_lat(shape))
    ).withColumn("shape", col("degrees"))
    return reprojected_df.withColumns(
        {**geometry.shape_counts(shape), **geometry.lon_lat_bounds(shape)}
    ).select(
        *(_clean_attribute(name).alias(name) for name in BOUNDARY_ATTRIBUTES),
        geometry.to_wkt(shape).alias("geometry_wkt"),
        "repaired",
        "polygons",
        "rings",
        "vertices",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
        *extra_cols,
        shape,
    )


def summarize_lon_lat_shapes(shapes_df: DataFrame, *keys: str) -> DataFrame:
    """Reproject geometries without repairing them and return their WKT, vertex count, bounds and mean vertex."""
    shape = col("degrees")
    vertices = geometry.flatten_vertices(shape)
    return (
        shapes_df.filter(isnotnull("shape"))
        .select(*keys, evaluate_once(utm_to_lon_lat(col("shape"))).alias("degrees"))
        .select(
            *keys,
            geometry.to_wkt(shape).alias("geometry_wkt"),
            size(vertices).alias("vertices"),
            *(
                bound.alias(name)
                for name, bound in geometry.lon_lat_bounds(shape).items()
            ),
            array_mean(vertices["x"]).alias("mean_lon"),
            array_mean(vertices["y"]).alias("mean_lat"),
        )
    )


def build_district_directory(boundaries_df: DataFrame) -> DataFrame:
    """Return each distinct row's code, repaired name, and reported area and perimeter, even for invalid geometries."""
    geometry_hash = fingerprint("geometry_wkt").alias("geometry")
    repaired_name = repair_mojibake(_clean_attribute("nom"))
    return (
        boundaries_df.select(*BOUNDARY_ATTRIBUTES, geometry_hash)
        .distinct()
        .select(
            _clean_attribute("codi_ua").alias("district_code"),
            repaired_name.alias("district_name"),
            (~repaired_name.eqNullSafe(_clean_attribute("nom"))).alias("name_repaired"),
            parse_decimal(col("area")).alias("district_area_m2"),
            parse_decimal(col("perimetre")).alias("district_perimeter_m"),
        )
    )


def get_district_names(boundaries_df: DataFrame) -> DataFrame:
    """Return one raw name per district code."""
    return boundaries_df.groupBy(col("codi_ua").alias("district_code")).agg(
        F.min("nom").alias("district_name")
    )
