"""Edge case tests for the column functions. All malformed text and documents here are synthetic."""

import struct
from datetime import date

import pytest
import regex
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from kerbside.functions import documents, earth, geometry, images, numbers, text, times
from tests import support
from tests.plain import shapes
from tests.support import evaluate, make_jpeg, png, utc


def assert_cases(spark, column_fn, cases, data_type="string"):
    values = list(cases)
    assert (
        dict(zip(values, evaluate(spark, column_fn(col("value")), values, data_type)))
        == cases
    )


def test_number_parsers_accept_only_plain_notation(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            " ",
            "NaN",
            "Infinity",
            "1e3",
            "12,5",
            ".5",
            "5.",
            "1d",
            "1\n",
            "\t1",
            "١",
            "9" * 400,
        ]
    )
    assert_cases(
        spark, numbers.parse_decimal, {" -1 ": -1.0, "+2.50": 2.5, "007": 7.0} | invalid
    )
    assert_cases(
        spark,
        numbers.parse_integer,
        {" +7 ": 7, "-0": 0, "7.0": None, str(2**63): None} | invalid,
    )
    years = {
        "2019.9": 2019,
        " 2019 ": 2019,
        "-1.5": -1,
        "2019 (*)": None,
        "3000000000": None,
    }
    assert_cases(spark, numbers.parse_truncated, years)
    arrays = [["1", invalid_value, " 2.5"] for invalid_value in [*invalid, "3;4"]]
    parsed = evaluate(
        spark, numbers.parse_decimals(col("value")), arrays, "array<string>"
    )
    assert parsed == [[1.0, None, 2.5]] * len(arrays)


def test_size_mb_and_percent_change(spark):
    assert_cases(
        spark, numbers.size_mb, {0: None, None: None, 1: 0.0, 131072: 0.13}, "bigint"
    )
    assert_cases(
        spark,
        lambda previous: numbers.percent_change(lit(5), previous),
        {10: -50.0, 0: None, None: None},
        "bigint",
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    valid = {
        "2025-03-09": utc(2025, 3, 9),
        "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.1234567Z": utc(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-01T00:30:00+02:00": utc(2025, 2, 28, 22, 30),
        "Sun, 09 Mar 2025 07:27:15 GMT": utc(2025, 3, 9, 7, 27, 15),
    }
    invalid = [
        None,
        "",
        "now",
        "2025",
        "2025-3-9",
        "2025-02-30",
        "2025-03-09T02:30",
        "2025-03-09T25:00:00",
    ]
    invalid += ["Sun, 31 Feb 2025 07:27:15 GMT", "Sun, 09 Mxr 2025 07:27:15 GMT"]
    timestamp = utc(2025, 3, 9, 2, 30, 5, 999999)
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(spark, times.parse_time, valid | dict.fromkeys(invalid))
        assert_cases(
            spark,
            times.parse_day,
            {
                "2025-03-18T99": date(2025, 3, 18),
                "2025-3-18T0": None,
                "2025-02-29": None,
            },
        )
        assert_cases(
            spark, times.iso_second, {timestamp: "2025-03-09T02:30:05"}, "timestamp"
        )
        assert_cases(
            spark,
            times.utc_hour,
            {timestamp: 2, utc(1969, 12, 31, 23, 59): 23},
            "timestamp",
        )
        assert_cases(
            spark,
            times.utc_month,
            {utc(2025, 4, 1): "2025-04", utc(2025, 3, 31, 23, 59): "2025-03"},
            "timestamp",
        )
        assert_cases(
            spark, times.utc_midnight, {date(2025, 3, 9): utc(2025, 3, 9)}, "date"
        )
        assert_cases(
            spark,
            lambda time: times.calendar_features(time)["day_of_week"],
            {timestamp: "Sunday"},
            "timestamp",
        )


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from([*"aÈ_9₂-🚇 \n\xa0\u0301|", "http", "HTTP"])
        ),
        min_size=50,
    )
)
def test_clean_text_matches_unicode_regex_reference(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    expected = [
        regex.sub(r"[^\p{L}\p{N}_\s]", "", regex.sub(r"http\S+", "", raw.lower()))
        for raw in texts
    ]
    assert evaluate(spark, text.clean_text(col("value")), texts) == expected


def test_text_normalization_and_extraction(spark):
    assert_cases(
        spark,
        text.clean_text,
        {
            "Glòries, e-bike http://x.y": "glòries ebike ",
            "http  a": "http  a",
            None: "",
        },
    )
    assert_cases(
        spark,
        text.repair_mojibake,
        {"MartÃ\xad": "Martí", "Gràcia": "Gràcia", "€Ã§": "€Ã§", "": "", None: None},
    )
    assert_cases(
        spark,
        text.normalize_name,
        {" Viajeros (Subidos)\t": "viajeros_subidos", "GWh total": "gwh_total"},
    )
    assert_cases(
        spark,
        text.file_stem,
        {"a.b/c.d.png": "c.d", "a.b/c": "c", "get?cid=1": "get?cid=1"},
    )
    assert_cases(
        spark,
        text.uri_account,
        {"at://did:x/a/b": "did:x", "at://": "", "plain": "unknown", None: "unknown"},
    )


def test_json_parsers_require_single_valid_value_of_expected_type(spark):
    invalid = [
        None,
        "",
        "<html>",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        "{'a':1}",
        '{"b":tru,"a":1}',
        '[{"a":1}]',
        '{"a":NaN}',
    ]
    valid = {
        ' {"a":1,"z":[]} ': {"a": 1},
        '{"a":"one"}': {"a": None},
        "{}": {"a": None},
        '{"a":1,"a":2}': {"a": 2},
    }
    assert_cases(
        spark,
        lambda value: documents.parse_json_object(value, "a int"),
        valid | dict.fromkeys(invalid),
    )
    arrays = {
        "[]": [],
        '[{"a": "{"}, 1, null, "{}", [{}]]': ['{"a":"{"}', None, None, None, None],
        "{}": None,
        "[{},]": None,
    }
    assert_cases(spark, documents.json_array_objects, arrays)


def test_xml_parser_requires_well_formed_document_with_expected_root(spark):
    invalid = [
        None,
        "",
        "<html><a>1</a></html>",
        "<r><a>1</a>",
        "<r><a>1</a></r>x",
        "<r/><r/>",
        "<r><a>&</a></r>",
    ]
    valid = {
        '\ufeff<?xml version="1.0"?>\n<!-- note --><r><a> x &amp; y </a></r>\n': {
            "a": "x & y"
        },
        "<r/>": {"a": None},
    }
    assert_cases(
        spark,
        lambda value: documents.parse_xml_root(value, "r", "a string"),
        valid | dict.fromkeys(invalid),
    )


def test_csv_quoting(spark):
    long_field = 'x""' * 50_000
    cases = {
        "a;; b;": ["a", "", " b", ""],
        '1;"a; ""b""";"";c': ["1", 'a; "b"', "", "c"],
        'a"b;c""': ['a"b', 'c""'],
        '"a"x;y': ["ax", "y"],
        ';"a";': ["", "a", ""],
        '1;"cut; ""sho': ["1", 'cut; "sho'],
        f'"{long_field}";1': ['x"' * 50_000, "1"],
    }
    assert_cases(spark, documents.csv_fields, cases)
    assert_cases(
        spark, documents.text_lines, {"\ufeffa\r\nb\n\nc\r": ["a", "b", "", "c", ""]}
    )


def test_image_headers(spark):
    thumbnail = make_jpeg(16, 9)
    with_thumbnail = (
        b"\xff\xd8\xff\xe1" + struct.pack(">H", len(thumbnail) + 2) + thumbnail
    )
    readable = {
        png(640, 70000): ("PNG", 640, 70000),
        png(1, 2)[:24]: ("PNG", 1, 2),
        make_jpeg(800, 600): ("JPEG", 800, 600),
        make_jpeg(800, 600, marker=0xC2): ("JPEG", 800, 600),
        with_thumbnail + b"\xff" + make_jpeg(4000, 3000)[2:]: ("JPEG", 4000, 3000),
    }
    unreadable = [
        None,
        b"",
        b"<html>",
        png(1, 2)[:23],
        make_jpeg(1, 2)[:10],
        with_thumbnail,
        make_jpeg(1, 2, marker=0xC4),
    ]
    expected = {
        content: dict(zip(("format", "width", "height"), header))
        for content, header in readable.items()
    }
    assert_cases(
        spark, images.image_header, expected | dict.fromkeys(unreadable), "binary"
    )


def test_parse_lon_lat(spark):
    invalid = ["2.1,x", "1,2,3", "2.1 41.3", "5", "", None]
    assert_cases(
        spark,
        geometry.parse_lon_lat,
        {"2.1, 41.3": {"x": 2.1, "y": 41.3}} | dict.fromkeys(invalid),
    )


def test_wkt_round_trip(spark):
    multipolygon = "MULTIPOLYGON (((0.0 0.0, 4.0 0.0, 0.0 4.0), (1.0 1.0)), ((0.1 -1.0E-9, 1.2E7 5.0)))"
    large_polygon = "POLYGON ((" + ", ".join(f"{x}.5 1.0" for x in range(30_000)) + "))"
    invalid = [
        None,
        "",
        "None",
        "POLYGON EMPTY",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 1)",
        "POLYGON ((0 0, 1))",
        "POLYGON (())",
    ]
    cases = {
        multipolygon: multipolygon,
        large_polygon: large_polygon,
        " polygon( (0  0,\n+1. .5 ) ) ": "POLYGON ((0.0 0.0, 1.0 0.5))",
    }
    assert_cases(
        spark,
        lambda value: geometry.to_wkt(geometry.parse_wkt(value)),
        cases | dict.fromkeys(invalid),
    )


def test_utm_to_lon_lat_matches_reference_across_zone(spark):
    utm_points = [
        (x, y)
        for x in (170_000, 430_000, 500_000, 830_000)
        for y in (0, 2_000_000, 4_580_000, 8_000_000)
    ]
    vertices_col = geometry.flatten_vertices(
        earth.utm_to_lon_lat(geometry.parse_wkt(col("value")))
    )
    (lon_lat_points,) = evaluate(
        spark, vertices_col, [shapes.write_wkt([[utm_points]])]
    )
    assert lon_lat_points[utm_points.index((500_000, 0))] == {"x": 3, "y": 0}
    for point, vertex in zip(utm_points, lon_lat_points, strict=True):
        assert (vertex["x"], vertex["y"]) == pytest.approx(
            shapes.to_degrees(*point), abs=1e-10
        )
