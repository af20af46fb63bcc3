"""Edge-case payloads not covered by the test tables. All are synthetic, and many are deliberately malformed."""

import io
import json
import struct
import zipfile
from pathlib import Path

import pytest

from kerbside.plans import feed_history, file_loads, routes
from kerbside.sources.feeds import parse_air_readings, parse_notices
from kerbside.sources.shapefiles import read_archives
from kerbside.streaming import publishing
from tests.plain import feeds, social
from tests.support import (
    assert_same_rows,
    append_input_file,
    make_jpeg,
    png,
    read_rows,
    run_jobs,
    run_statement,
    utc,
)

MALFORMED_BODIES = [
    None,
    "",
    "<html><body>502</body></html>",
    '[{"a": 1',
    '{"a": 1} trailing',
    "7",
    "null",
]
HEADER = (
    "codigo_estacion;nombre_estacion;tramo_horario;viajeros_subidos;viajeros_bajados"
)
FILES = {
    "a.png": png(3, 4),
    "b.jpg": make_jpeg(5, 6),
    "page": b"<html>",
    "empty": b"",
    "null": None,
    "5": png(1, 1),
}
FILES["https://blobs.example/get?did=unknown&cid=c1"] = png(7, 8)


def gml(*features):
    members = "".join(
        f"<gml:featureMember>{feature}</gml:featureMember>" for feature in features
    )
    return f'<wfs:FeatureCollection xmlns:wfs="w" xmlns:gml="g" xmlns:cite="c">{members}</wfs:FeatureCollection>'


def feature(**elements):
    children = "".join(
        f"<cite:{name}>{value}</cite:{name}>" for name, value in elements.items()
    )
    return f'<cite:mct2_v_afectacions_data fid="1">{children}</cite:mct2_v_afectacions_data>'


def event(embed, key="k", **overrides):
    commit = {
        "operation": "create",
        "collection": "app.bsky.feed.post",
        "rkey": key,
        "record": {"embed": embed},
    }
    return {"did": "did:a", "commit": commit | overrides}


FEEDS = {
    "passenger_csv": [
        HEADER,
        f"{HEADER};codigo estacion\n1;a;s;1;1;1",
        f'\ufeff{HEADER};Update;FECHA\r\n\r\n +1 ;" a;""b""";;"";-1;;2025-03-01\r\n'
        + "2;a;s;1;1;;\r\n;;;;;;\n3;a;s;x;1;no;no",
        f"{HEADER}\n1;a;s;1\n1;a;s;1;1;1\n1;a;s; ;1\n1;a;s;1.0;1\n{2**63};a;s;1;1\n \n{2**63 - 1};a;s;1;1\n",
    ],
    "indicator_csv": [
        "año;GWh total\n2019;1",
        "GWh total; Año ;x\n1.5; 2019.9 \n7,5;2020;1;2\n2\n3;Total\nNaN;2021",
    ],
    "incident_gml": [
        gml(),
        gml(feature(), "", feature(cap_a="", causa=" a &amp; <![CDATA[<b>]]> ")),
        gml(feature(nivell=""), feature(), feature(tipus="2.0")),
        gml(
            feature(
                identificador="-4",
                data="2025-03-01T00:00:00.25+01:00",
                other="<x>1</x>",
            )
        ),
        gml(feature())[:-3],
    ],
    "air_json": [
        [],
        {"error": True},
        [{"h01": 5, "H02": "x", "data": None}, None, 3, "{}", [{}], {}],
    ],
    "rail_notices": [
        '[{"a": 1, "A": null, "a": {"b": [1, "é"]}, "timestamp": "sent", "": true}, "text", {}]',
        [
            {"link": "x", "title": "one"},
            {"link": 5},
            {"link": ""},
            {"Link": "y"},
            {"link": "x", "Title": "two"},
        ],
    ],
    "ingest_log": [
        *(
            {"dataset": "d", "row_count": count, "file_size_bytes": count}
            for count in (8, None, 0, 5, 6)
        ),
        {"row_count": 1},
        {
            "dataset": "",
            "records_ingested": 1,
            "file_size_MB": 0.0,
            "warnings": [None, {}],
            "timestamp": "today",
        },
    ],
}
IMAGES = {"$type": "app.bsky.embed.images", "images": [{"fullsize": "a.png"}, {}, None]}
SOCIAL_FEEDS = {
    "post_event": [
        event(IMAGES),
        event({"$type": "app.bsky.embed.images"}, ""),
        event({"$type": "app.bsky.embed.recordWithMedia", "media": IMAGES}),
        event(
            {
                "$type": "app.bsky.embed.recordWithMedia",
                "media": IMAGES | {"$type": "other"},
            }
        ),
        event({"$type": "app.bsky.embed.external"}),
        event("not an object"),
        event(None, None),
        event(None, operation="delete"),
    ],
    "post_thread": [{"error": "NotFound"}, {"thread": {"post": {}}}],
    "post_message": [
        {},
        {
            "media_urls": [
                None,
                "",
                {},
                5,
                "5",
                [],
                {"$type": "blob"},
                {"$type": "blob", "ref": {"$link": "c1"}},
            ]
        },
        {
            "uri": "u",
            "media_urls": ["page", "empty", "null", "gone", "a.png", "a.png"],
            "metrics": {"likes": -1},
        },
        {"uri": "u", "media_urls": ["gone"]},
        {"uri": "", "media_urls": ["gone"], "author": None},
    ],
    "tweet_search": [
        {"meta": {}},
        {
            "data": [
                None,
                4,
                {"id": "1"},
                {
                    "id": "2",
                    "author_id": "a",
                    "attachments": {"media_keys": list("xvqp")},
                },
            ],
            "includes": {
                "users": [
                    {"id": "a", "username": "old"},
                    None,
                    {"id": "a", "username": "new"},
                ],
                "media": [
                    {"media_key": "p", "type": "photo", "url": "a.png"},
                    {"media_key": "q", "type": "photo", "url": "b.jpg"},
                    {"media_key": "v", "type": "video", "url": "a.png"},
                ],
            },
        },
    ],
    "image_search": [
        {
            "images_results": [
                {"thumbnail": "page"},
                None,
                {"thumbnail": "a.png"},
                "text",
            ]
        },
        {"images_results": [{"thumbnail": "a.png"}, {}, {"thumbnail": "b.jpg"}]},
        {"images_results": [{"thumbnail": "gone"}]},
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for table, bodies_by_feed in (
        ("feed_payloads", FEEDS),
        ("social_payloads", SOCIAL_FEEDS),
    ):
        payloads = [
            (feed, body)
            for feed in bodies_by_feed
            for body in bodies_by_feed[feed] + MALFORMED_BODIES
        ]
        rows = [
            {
                "payload_id": 3 * n,
                "received_at": utc(2025, 3, 1 + n % 3, 23, 59, 59, 9),
                "feed": feed,
            }
            | {
                "request": "a b/c",
                "body": json.dumps(body) if isinstance(body, list | dict) else body,
            }
            for n, (feed, body) in enumerate(payloads)
        ]
        append_input_file(folder, table, rows)
    append_input_file(
        folder,
        "stored_files",
        (
            {"address": name, "kind": "download", "content": data}
            for name, data in FILES.items()
        ),
    )
    append_input_file(
        folder,
        "term_lists",
        (
            {"list_name": "account", "term": "did:a", "source": name}
            for name in (None, "z", "b")
        ),
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    social_jobs = [
        "post_stream_landing",
        "post_failure_log",
        "tweet_landing",
        "search_image_landing",
    ]
    return run_jobs(spark, folder, [*social_jobs, *feeds.REFERENCE_BY_JOB])


@pytest.mark.parametrize("name", feeds.REFERENCE_BY_JOB)
def test_polled_feeds_match_reference(folder, results, name):
    expected = list(feeds.REFERENCE_BY_JOB[name](read_rows(folder, "feed_payloads")))
    assert expected
    assert_same_rows(results[name].result(), expected)


def test_social_feeds_match_reference(folder, results):
    payloads = read_rows(folder, "social_payloads")
    expected_posts, expected_failures = social.landed_posts(payloads, FILES)
    assert_same_rows(results["post_stream_landing"].result(), expected_posts)
    assert_same_rows(results["post_failure_log"].result(), expected_failures)
    assert_same_rows(results["tweet_landing"].result(), social.tweets(payloads, FILES))
    assert_same_rows(
        results["search_image_landing"].result(), social.search_hits(payloads, FILES)[0]
    )


def test_published_messages_include_media_urls(spark, folder):
    messages = []
    published_df = publishing.post_feed_publish(
        spark, folder, forward=lambda batch_df: messages.extend(batch_df.collect())
    )
    expected = social.published_posts(
        read_rows(folder, "social_payloads"), read_rows(folder, "term_lists")
    )
    assert_same_rows(published_df, expected)
    assert json.loads(min(messages).value) == {
        "timestamp": "2025-03-01T23:59:59",
        "text": "[No Content]",
        "uri": "at://did:a/app.bsky.feed.post/k",
        "source": "b",
        "media_urls": ["a.png", None, None],
        "author": dict.fromkeys(["handle", "displayName", "avatar"]),
        "metrics": dict.fromkeys(["likes", "reposts", "replies"]),
    }


def test_rejected_records_have_error_reasons(spark, folder, lake_dir):
    summary = feed_history.feed_reject_summary(spark, folder).collect()
    assert {
        (row.feed, row.error): (row.rejects, row.deliveries) for row in summary
    } == {
        ("passenger_csv", "Empty file"): (2, 2),
        ("passenger_csv", "A column is missing or repeated"): (6, 6),
        ("passenger_csv", "Wrong number of fields"): (3, 1),
        ("passenger_csv", "codigo_estacion is not an integer"): (1, 1),
        ("passenger_csv", "viajeros_subidos is not an integer"): (3, 2),
        ("indicator_csv", "Empty file"): (2, 2),
        ("indicator_csv", "No year column"): (6, 6),
        ("indicator_csv", "No year"): (2, 1),
        ("incident_gml", "Broken body"): (8, 8),
        ("incident_gml", "level is not a number"): (1, 1),
        ("incident_gml", "type is not a number"): (1, 1),
        ("air_json", "Broken body"): (8, 8),
        ("rail_notices", "Broken body"): (7, 7),
        ("ingest_log", "Broken body"): (7, 7),
        ("ingest_log", "Missing dataset"): (1, 1),
        ("post_event", "Broken body"): (7, 7),
        ("post_event", "Missing rkey"): (1, 1),
        ("post_thread", "Broken body"): (7, 7),
        ("post_thread", "No post in the answer"): (1, 1),
        ("image_search", "Broken body"): (7, 7),
        ("post_message", "Malformed message"): (7, 7),
        ("tweet_search", "Broken body"): (7, 7),
        ("tweet_search", "Missing id"): (2, 1),
        ("tweet_search", "Missing author_id"): (1, 1),
    }
    file_loads.passenger_csv_landing(spark, folder, lake_dir)
    quarantined_df = spark.read.parquet(
        f"{lake_dir}/quarantine/passenger_volume"
    ).filter("error like 'Wrong%'")
    assert sorted(row.raw for row in quarantined_df.collect()) == [
        " ",
        "1;a;s;1",
        "1;a;s;1;1;1",
    ]


def test_json_parsing_preserves_number_literals_and_rejects_trailing_data(spark):
    bodies = [
        '[{"h01": 12.50, "h02": 1e2, "h03": 80190430.0, "h04": -0, '
        '"h05": "a\\"1.10", "h06": {"x": [1.10, "2.0"]}}, 7.0]',
        '[{"h01":"7"}],"x":1',
        '[{"h01":"7"}],2',
        '[{"h01":"7"}],"reached":true}',
        '[{"h01": 01}]',
    ]
    payloads_df = spark.createDataFrame(
        [(n, utc(2025, 3, 1), body) for n, body in enumerate(bodies)],
        "payload_id int, received_at timestamp, body string",
    )
    expected = {
        "h01": "12.50",
        "h02": "1e2",
        "h03": "80190430.0",
        "h04": "-0",
        "h05": 'a"1.10',
        "h06": '{"x":[1.10,"2.0"]}',
    }

    reading, *rejected_rows = (
        parse_air_readings(payloads_df).orderBy("payload_id").collect()
    )
    (notice,) = parse_notices(payloads_df).filter("error is null").collect()

    assert {name: reading[name] for name in expected} == expected
    assert [row.error for row in rejected_rows] == ["Broken body"] * 4
    assert notice.notice == expected | {"timestamp": "2025-03-01T00:00:00"}


def test_route_landing_requires_congestion_change_and_valid_map(
    spark, input_dir, folder
):
    def make_response(traffic_duration, base_duration=1000):
        leg = {
            "duration": {"value": base_duration},
            "duration_in_traffic": {"value": traffic_duration},
        }
        return json.dumps({"status": "OK", "routes": [{"legs": [leg, {}]}, {}]})

    valid_cases = [
        (1100, "a.png"),
        (1100, "gone"),
        (1101, "page"),
        (1100, "a.png"),
        (1300, "b.jpg"),
        (1301, "a.png"),
        (None, "5"),
    ]
    responses = [
        (make_response(traffic_duration), url) for traffic_duration, url in valid_cases
    ]
    responses += [
        (body, "a.png")
        for body in [
            *MALFORMED_BODIES,
            make_response(5, 0),
            "{}",
            '{"status":"OK"}',
            '{"status":"NOT_FOUND"}',
        ]
    ]
    common_fields = {
        "received_at": utc(2025, 3, 1),
        "run_at": utc(2025, 3, 1),
        "route_index": 7,
        "ruta": "a b/c",
    }
    polls = [
        common_fields | {"poll_id": n, "response": body, "map_url": url}
        for n, (body, url) in enumerate(responses)
    ]
    append_input_file(input_dir, "route_polls", polls)
    (input_dir / "stored_files.parquet").symlink_to(
        Path(folder, "stored_files.parquet")
    )

    landed_df = routes.route_congestion_landing(spark, str(input_dir))

    levels = dict(landed_df.select("poll_id", "congestion_level").collect())
    assert levels == {0: "green", 4: "orange", 5: "red", 6: "green"}
    assert landed_df.first().file_name == "07_a_b_c_route.png"
    assert routes.route_run_manifest(spark, str(input_dir)).first()[1:5] == (
        18,
        4,
        2,
        12,
    )
    expected = run_statement(input_dir, "route_congestion_levels")
    assert_same_rows(routes.route_congestion_levels(spark, str(input_dir)), expected)


def make_zip(compression=zipfile.ZIP_DEFLATED, **members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for extension, content in members.items():
            archive.writestr(f"layers/a.{extension}", content)
    return buffer.getvalue()


@pytest.fixture
def layer():
    ring = struct.pack("<i32xiii8d", 5, 1, 4, 0, 0, 0, 0, 1, 1, 0, 0, 0)
    shp = (
        bytes(100)
        + struct.pack(">ii", 1, len(ring) // 2)
        + ring
        + struct.pack(">ii", 2, 2)
        + bytes(4)
    )
    return (
        shp,
        struct.pack("<4xIHH20x11s5xB15xc", 2, 65, 6, b"NOM", 5, b"\r")
        + " ç   ".encode()
        + b"      ",
    )


def test_archive_load_tolerates_corruption_at_any_byte(spark, layer):
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_zips = [
        make_zip(compression, shp=layer[0], dbf=layer[1])
        for compression in compression_methods
    ]
    corrupt_zips = [
        data[:i] + bytes([data[i] ^ 0x55]) + data[i + 1 :]
        for data in valid_zips
        for i in range(len(data))
    ]
    archives_df = spark.createDataFrame(
        [(str(n), utc(2025, 3, 1), content) for n, content in enumerate(corrupt_zips)],
        ["address", "saved_at", "content"],
    )
    assert read_archives(archives_df).select("address").distinct().count() == len(
        corrupt_zips
    )


def test_unreadable_archives_are_quarantined(spark, layer, input_dir, lake_dir):
    shp, dbf = layer
    valid_zip = make_zip(shp=shp, dbf=dbf)
    unreadable = [
        None,
        b"",
        valid_zip[:-30],
        valid_zip[:45] + bytes(9) + valid_zip[54:],
        make_zip(shp=shp),
        make_zip(dbf=dbf),
    ]
    unreadable += [
        make_zip(shp=shp[:-20], dbf=dbf),
        make_zip(shp=shp[:-12], dbf=dbf),
        make_zip(shp=shp, dbf=dbf[:-3]),
    ]
    contents = {
        "latin": valid_zip,
        "utf": make_zip(shp=shp, dbf=dbf, cpg=b"utf-8\n"),
        **dict(zip("abcdefghi", unreadable)),
    }
    common_fields = {"kind": "archive", "saved_at": utc(2025, 3, 1)}
    append_input_file(
        input_dir,
        "stored_files",
        (
            common_fields | {"address": name, "content": data}
            for name, data in contents.items()
        ),
    )

    landed_df = file_loads.boundary_archive_landing(spark, str(input_dir), lake_dir)

    expected = [
        ("latin", 1, None, "Ã§", 4),
        ("latin", 2, None, None, 0),
        ("utf", 1, None, "ç", 4),
        ("utf", 2, None, None, 0),
    ]
    assert (
        sorted(
            landed_df.select(
                "address", "record_no", "codi_ua", "nom", "vertices"
            ).collect()
        )
        == expected
    )
    assert spark.read.parquet(f"{lake_dir}/quarantine/admin_boundaries").count() == len(
        unreadable
    )
