"""Generate small random tables from a few edge-case values, so that ties, nulls, duplicates and hot keys are common."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

from kerbside.schemas import HOUR_COLUMNS, INDICATOR_COLUMNS
from tests.support import append_input_file, utc

SNAPSHOTS = [date(2025, 3, 1), date(2025, 5, 1), date(2025, 5, 31), date(2025, 5, 31)]
MONTH_END = utc(2025, 4, 30, 23, 59, 59)
# Vocabulary for synthetic posts.
WORDS = [
    "Metro",
    "sants",
    "sants",
    "bé",
    "late!",
    "espanya",
    "prize",
    "http://x.example/metro",
    "\n",
    "\xa0",
    "",
    "🚇",
]


def _make_route_response(traffic: int | None) -> str:
    leg = {"duration": {"value": 1000}, "duration_in_traffic": {"value": traffic}}
    return json.dumps({"status": "OK", "routes": [{"legs": [leg]}]})


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)

    def write_random_table(
        table: str, n_rows: int, id_column: str = "", **column_values: list
    ) -> None:
        ids = rng.sample(range(10**6), n_rows)
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(n_rows * 3 // 4)
        ]
        append_input_file(
            output_dir,
            table,
            (rng.choice(rows) | {id_column: row_id} for row_id in ids),
        )

    arrival_times = [
        MONTH_END + timedelta(minutes=15 * step, microseconds=offset)
        for step in range(40)
        for offset in (0, 1)
    ]
    passenger_counts = [None, -1, 0, 1, 1, 60_000]
    write_random_table(
        "passenger_volume",
        300,
        codigo_estacion=[None, *[1] * 15, *range(2, 30)],
        nombre_estacion=[None, "A", "a", "A  B", ""],
        tramo_horario=[None, *(f"{hour:02d}:00" for hour in range(13))],
        viajeros_subidos=passenger_counts,
        viajeros_bajados=passenger_counts,
        ingest_date=SNAPSHOTS,
    )
    district_by_station = {"A": "01", "a": "XX", "A  B": "02", "": "03"}
    append_input_file(
        output_dir,
        "station_districts",
        (
            {"nombre_estacion": name, "district_code": code}
            for name, code in district_by_station.items()
        ),
    )
    write_random_table(
        "admin_boundaries",
        16,
        codi_ua=["01", "02", None],
        nom=[None, "None", "Z"],
        ingest_date=SNAPSHOTS,
    )
    write_random_table(
        "environmental_indicators",
        300,
        operator_id=[*[1] * 8, *range(2, 16)],
        year=[None, 19, 2013, 2016, 2019],
        ingest_date=SNAPSHOTS,
        **dict.fromkeys(INDICATOR_COLUMNS, [None, math.nan, 0.0, 3.0, 7.0, 7.0, -3.0]),
    )
    write_random_table(
        "road_incidents",
        900,
        "msg_id",
        received_at=arrival_times,
        id=[0, *[1] * 6, *range(2, 12)],
        type=[2, 3],
        level=[0, 5],
        road=[None, "A-2", "A-2", "A-27", "AP-2", "a-2", "B-10"],
        cause=[None, "", "x", "X", "x"],
        direction=[None, "", "up"],
        description=[None, "", "text"],
        pk_start=[1.0, 9.0, math.nan],
        pk_end=[2.5],
        latitude=[None, math.nan, 91.0, *[41.4, 41.403, 41.41] * 3],
        longitude=[2.1, 2.1, 2.104],
        timestamp=[
            None,
            MONTH_END,
            MONTH_END + timedelta(seconds=0.9),
            MONTH_END + timedelta(seconds=1),
        ],
    )
    write_random_table(
        "air_readings",
        200,
        "reading_id",
        data=[
            None,
            "2025-02-30",
            "2025-4-30",
            "2025-04-30",
            "2025-04-30T00:00:00.000",
            "2025-05-01x",
        ],
        nom_estacio=[None, "", *["hot"] * 6, *"abcdefgh"],
        contaminant=[None, "", "NO2"],
        municipi=[None, "", "Town"],
        latitud=[None, "41,4", "41.4", " 41.402 ", "95"],
        longitud=["NaN", "2.1", "2.1"],
        altitud=[None, "3"],
        **dict.fromkeys(
            HOUR_COLUMNS,
            [None, "", "NaN", "12,5", "1;2", "1e1", *["-1", "7", " 7.0 ", "+2.5"] * 40],
        ),
    )
    write_random_table(
        "posts",
        400,
        "row_id",
        received_at=arrival_times,
        uri=[None, *[""] * 100, *map(str, range(200))],
        timestamp=[
            None,
            "",
            "2025-03-01",
            "2025-03-01T00:30:00+02:00",
            "2025-02-30T10:00:00Z",
        ],
        text=[None, *(" ".join(rng.choices(WORDS, k=i % 9)) for i in range(200))],
        source=[None, "", "Shop", *"abcdefghijk"],
        likes=[None, -1, 2**31 - 1],
        image_url=[None, ""],
    )
    terms = {
        "topic": "METRO",
        "place": "Sants",
        "exclusion": "pan",
        "positive": "Bé",
        "negative": "late",
        "mute": "Prize",
    }
    append_input_file(
        output_dir,
        "term_lists",
        (
            {"list_name": name, "term": term, "source": "sho"}
            for name, term in terms.items()
        ),
    )
    write_random_table(
        "route_polls",
        200,
        "poll_id",
        received_at=arrival_times,
        run_at=arrival_times[:12],
        ruta=[None, "a b", "a/b", "c", ""],
        response=[
            None,
            '{"status": "DENIED"}',
            *map(_make_route_response, (None, 900, 1000, 1300, 1301)),
        ],
    )
