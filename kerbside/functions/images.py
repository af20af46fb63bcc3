"""Read the format and dimensions of PNG and JPEG images from their headers, without decoding pixel data."""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    lit,
    startswith,
    substring,
    when,
)

from kerbside.session import register_module_by_value

register_module_by_value(__name__)

# The PNG signature, followed by the length and type of the IHDR chunk, whose data starts with the width and height.
_PNG_HEADER = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
_JPEG_SOI_MARKER = b"\xff\xd8"
# JPEG markers: start-of-frame for every coding process, those with no length field, and those that end the headers.
_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset({0x01, *range(0xD0, 0xD9)})
_TERMINAL_MARKERS = frozenset({0xD9, 0xDA})


def parse_jpeg_size(content: bytes) -> tuple[int, int] | None:
    """Parse the width and height from a JPEG frame header, skipping other segments and any embedded thumbnails."""
    offset = len(_JPEG_SOI_MARKER)
    while offset + 9 <= len(content) and content[offset] == 0xFF:
        marker, length, _, height, width = struct.unpack_from(
            ">BHBHH", content, offset + 1
        )
        if marker in _FRAME_MARKERS:
            return width, height
        if marker in _TERMINAL_MARKERS:
            return None
        if marker == 0xFF:
            offset += 1
        else:
            offset += 2 if marker in _STANDALONE_MARKERS else 2 + length
    return None


def _parse_jpeg_sizes(contents: pa.Array) -> pa.Array:
    sizes = [
        parse_jpeg_size(content.as_py()) if content.is_valid else None
        for content in contents
    ]
    return pa.array(sizes, pa.struct([("width", pa.int32()), ("height", pa.int32())]))


def _read_big_endian_int(content: Column, offset: int) -> Column:
    return conv(F.hex(substring(content, offset + 1, 4)), 16, 10).try_cast("int")


def image_header(content: Column) -> Column:
    """Return an image's ``struct<width, height, format>``, or null if its size header is missing or truncated.

    The format is detected from magic bytes, since PNG files are often saved with a ``.jpg`` extension. Only JPEG
    content is sent to the Python UDF, because its frame header has no fixed offset.
    """
    size_offset = len(_PNG_HEADER)
    is_png = startswith(content, lit(_PNG_HEADER)) & (
        F.length(content) >= size_offset + 8
    )
    width = _read_big_endian_int(content, size_offset)
    height = _read_big_endian_int(content, size_offset + 4)
    png_size = F.struct(width.alias("width"), height.alias("height"))
    jpeg_size = arrow_udf(_parse_jpeg_sizes, "width int, height int")(
        when(startswith(content, lit(_JPEG_SOI_MARKER)), content)
    )
    size = when(is_png, png_size).when(jpeg_size["width"].isNotNull(), jpeg_size)
    return size.withField("format", when(is_png, "PNG").when(~is_png, "JPEG"))


def format_dimensions(width: Column, height: Column) -> Column:
    """Format image dimensions as a string such as ``640x480``."""
    return concat(width.cast("string"), lit("x"), height.cast("string"))
