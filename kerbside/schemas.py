"""Schema definitions for the input tables and for record types shared across tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

PASSENGER_COUNT_SCHEMA = (
    "codigo_estacion bigint, nombre_estacion string, tramo_horario string, "
    "viajeros_subidos bigint, viajeros_bajados bigint"
)

# Maps the headers of an operator's environmental spreadsheet to column names.
INDICATOR_HEADERS = {
    "Año": "year",
    "GWh traccion electrica": "gwh_traccion_electrica",
    "Millones de litros de diesel consumidos": "millones_litros_diesel_consumidos",
    "GWh L diesel": "gwh_l_diesel",
    "GWh total": "gwh_total",
    "Intensidad Energetica (Wh UT)": "intensidad_energetica_wh_ut",
    "Intensidad de Carbono (g CO2 UT)": "intensidad_carbono_g_co2_ut",
    "Gastos e inversiones ambientales ( miles de euros)": "gastos_inversiones_ambientales_euros",
    "Consumo de agua (m3)": "consumo_agua_m3",
    "Generacion de residuos peligrosos (toneladas)": "generacion_residuos_peligrosos_toneladas",
    "Porcentaje Trafico Viajeros con trenes baja emision acustica": (
        "porcentaje_trafico_viajeros_trenes_baja_emision_acustica"
    ),
    "Porcentaje Trafico Mercancias con trenes baja emision acustica": (
        "porcentaje_trafico_mercancias_trenes_baja_emision_acustica"
    ),
}
INDICATOR_COLUMNS = [name for name in INDICATOR_HEADERS.values() if name != "year"]
INDICATOR_YEAR_SCHEMA = "year int, " + ", ".join(
    f"{name} double" for name in INDICATOR_COLUMNS
)

BOUNDARY_ATTRIBUTES = ["codi_ua", "nom", "area", "perimetre"]
BOUNDARY_SCHEMA = ", ".join(
    f"{name} string" for name in [*BOUNDARY_ATTRIBUTES, "geometry_wkt"]
)

INCIDENT_SCHEMA = (
    "id bigint, type bigint, road string, pk_start double, pk_end double, cause string, level bigint, "
    "destination string, direction string, description string, latitude double, longitude double, "
    "timestamp timestamp, source string"
)
REJECTED_INCIDENT_SCHEMA = (
    f"msg_id bigint, received_at timestamp, {INCIDENT_SCHEMA}, error string"
)

HOUR_COLUMNS = [f"h{hour:02d}" for hour in range(1, 25)]
AIR_READING_SCHEMA = (
    "data string, nom_estacio string, codi_eoi string, contaminant string, unitats string, municipi string, "
    "area_urbana string, latitud string, longitud string, "
    + ", ".join(f"{hour} string" for hour in HOUR_COLUMNS)
)

POST_DETAILS_SCHEMA = "author_handle string, author_name string, author_avatar string, likes int, reposts int, replies int"
POST_SCHEMA = (
    f"uri string, timestamp string, text string, source string, {POST_DETAILS_SCHEMA}"
)
IMAGE_SCHEMA = (
    "image_width int, image_height int, image_size_kb float, image_binary binary"
)

DELIVERY_SCHEMA = (
    "payload_id bigint, received_at timestamp, feed string, request string, body string"
)
REJECT_SCHEMA = "payload_id bigint, item_index int, error string, raw string"

INPUT_TABLES = {
    "admin_boundaries": f"{BOUNDARY_SCHEMA}, ingest_date date",
    "air_readings": f"reading_id bigint, received_at timestamp, {AIR_READING_SCHEMA}, altitud string",
    "environmental_indicators": f"operator_id bigint, {INDICATOR_YEAR_SCHEMA}, ingest_date date",
    "feed_payloads": DELIVERY_SCHEMA,
    "passenger_volume": f"{PASSENGER_COUNT_SCHEMA}, ingest_date date",
    "posts": (
        f"row_id bigint, received_at timestamp, {POST_SCHEMA}, image_url string, image_path string, {IMAGE_SCHEMA}, "
        "hand_label string"
    ),
    "road_incidents": f"msg_id bigint, received_at timestamp, {INCIDENT_SCHEMA}",
    "route_polls": (
        "poll_id bigint, received_at timestamp, run_at timestamp, route_index bigint, ruta string, "
        "lat1 double, lon1 double, lat2 double, lon2 double, response string, map_url string"
    ),
    "sentiment_model": "file_name string, content binary",
    "social_payloads": DELIVERY_SCHEMA,
    "station_districts": "nombre_estacion string, district_code string",
    "stored_files": "address string, kind string, saved_at timestamp, content binary",
    "term_lists": "list_name string, term string, source string",
    "traced_boundaries": f"shape_id bigint, {BOUNDARY_SCHEMA}",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order."""
    return list(_parse_column_names(schema))


@cache
def _parse_column_names(schema: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(schema).names)
