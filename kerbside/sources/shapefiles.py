"""Reader for zipped polygon shapefiles. Spark has no built-in one, so archives are decoded in parallel on executors."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.geometry import SHAPE_SCHEMA
from kerbside.functions.times import to_utc_date
from kerbside.schemas import BOUNDARY_ATTRIBUTES
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

_DECODED_SCHEMA = f"address string, ingest_date date, error string, record_no int, fields map<string, string>, shape {SHAPE_SCHEMA}"
_VERTEX_FIELDS = [pa.field("x", pa.float64()), pa.field("y", pa.float64())]
# Shapefile shape types: Null, Polygon, PolygonZ and PolygonM. Z and M values are stored after the points.
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Polygons = list[list[np.ndarray]]


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per record in each archive's first layer, with its attributes and ``shape``.

    An unreadable archive produces a single row with ``error`` set.
    """
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, ingest_date, content in zip(*batch.columns):
                yield _decode_archive(
                    {"address": address.as_py(), "ingest_date": ingest_date.as_py()},
                    content.as_py(),
                    arrow_schema,
                )

    return (
        archives_df.select(
            "address", to_utc_date(col("saved_at")).alias("ingest_date"), "content"
        )
        .mapInArrow(decode_batches, schema)
        .withColumns(
            {name: nullif(col("fields")[name], lit("")) for name in BOUNDARY_ATTRIBUTES}
        )
        .withColumn("shape", when(F.size("shape") > 0, col("shape")))
        .drop("fields")
    )


def _decode_archive(
    metadata: dict, content: bytes | None, arrow_schema: pa.Schema
) -> pa.RecordBatch:
    try:
        shp, dbf, encoding = _read_first_layer(content or b"")
        shapes = list(_parse_shapes(shp))
        attributes = list(_parse_attributes(dbf, encoding))
        if len(shapes) != len(attributes):
            raise ValueError(
                f"{len(shapes)} shapes but {len(attributes)} attribute records"
            )
    except _DECODING_ERRORS as error:
        return pa.RecordBatch.from_pylist(
            [{**metadata, "error": f"Unreadable archive: {error}"}], arrow_schema
        )
    records = [
        {**metadata, "record_no": record_no, "fields": fields}
        for record_no, fields in enumerate(attributes, start=1)
    ]
    batch = pa.RecordBatch.from_pylist(records, arrow_schema)
    shape_field = arrow_schema.field("shape")
    return batch.set_column(
        arrow_schema.get_field_index("shape"),
        shape_field,
        _to_arrow(shapes).cast(shape_field.type),
    )


def _read_first_layer(content: bytes) -> tuple[bytes, bytes, str]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = set(archive.namelist())
        shp_name = min((name for name in members if name.endswith(".shp")), default="")
        dbf_name, cpg_name = (
            shp_name.removesuffix(".shp") + extension for extension in (".dbf", ".cpg")
        )
        if not shp_name or dbf_name not in members:
            raise ValueError("no shapefile with an attribute table")
        code_page = archive.read(cpg_name) if cpg_name in members else b""
        encoding = (
            "utf-8"
            if code_page.strip().upper() in (b"UTF-8", b"UTF8", b"65001")
            else "latin-1"
        )
        return archive.read(shp_name), archive.read(dbf_name), encoding


def _parse_shapes(shp: bytes) -> Iterator[Polygons]:
    offset = 100
    while offset < len(shp):
        size = 2 * struct.unpack_from(">I", shp, offset + 4)[0]
        record = shp[offset + 8 : offset + 8 + size]
        offset = offset + 8 + size
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type not in (_NULL_SHAPE, *_POLYGON_SHAPES):
            raise ValueError(f"shape type {shape_type} is not a polygon")
        yield [] if shape_type == _NULL_SHAPE else _parse_polygons(record)


def _parse_polygons(record: bytes) -> Polygons:
    """Group a record's rings into polygons, each a clockwise exterior ring followed by its anticlockwise holes."""
    ring_count, point_count = struct.unpack_from("<II", record, 36)
    ring_offsets = np.frombuffer(record, "<i4", ring_count, 44)
    points = np.frombuffer(record, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    polygons = []
    for ring in filter(len, np.split(points, ring_offsets[1:])):
        x, y = (ring - ring[0]).T
        if np.dot(x[:-1], y[1:]) < np.dot(x[1:], y[:-1]) or not polygons:
            polygons.append([])
        polygons[-1].append(ring)
    return polygons


def _parse_attributes(dbf: bytes, encoding: str) -> Iterator[dict[str, str]]:
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    end = header_size + record_count * record_size
    if len(dbf) < end:
        raise ValueError("the attribute table is cut short")
    field_slices, offset = {}, 1
    for position in range(32, header_size - 31, 32):
        name, width = struct.unpack_from("<11s5xB", dbf, position)
        if name.startswith(b"\r"):
            break
        field_slices[name.partition(b"\0")[0].decode("latin-1").lower()] = slice(
            offset, offset + width
        )
        offset += width
    for start in range(header_size, end, record_size):
        record = dbf[start : start + record_size]
        yield {
            name: record[field_slice].decode(encoding, "replace").strip(" \0")
            for name, field_slice in field_slices.items()
        }


def _to_arrow(shapes: list[Polygons]) -> pa.Array:
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    nested = pa.StructArray.from_arrays(
        list(np.concatenate([np.empty((0, 2)), *rings]).T), fields=_VERTEX_FIELDS
    )
    for level in (rings, polygons, shapes):
        nested = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, level)], dtype=np.int32), nested
        )
    return nested
