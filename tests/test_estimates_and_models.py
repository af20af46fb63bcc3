"""Check approximate jobs against error bounds and ML models against accuracy thresholds on held-out data."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbside.operators import incidents, profiles
from kerbside.plans import air_quality, models, roads
from tests.plain.values import group_by, mean, find_connected_components
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    read_rows,
    run_statement,
    utc,
)


def test_approx_distinct_incidents(spark, tables):
    ids_by_group = defaultdict(list)
    for row in read_rows(tables, "road_incidents"):
        if row["id"] and row["road"] is not None and row["timestamp"]:
            for period in (f"{row['timestamp']:%Y-%m}", "all"):
                ids_by_group[row["road"], period].append(row["id"])
    estimates = roads.approx_distinct_incidents(spark, tables).collect()
    assert {(row.road, row.period): row.messages for row in estimates} == {
        key: len(ids) for key, ids in ids_by_group.items()
    }
    for row in estimates:
        assert row.approx_incidents == pytest.approx(
            len(set(ids_by_group[row.road, row.period])), rel=0.05, abs=2
        )


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    messages_df = spark.range(1, 300_001).withColumns(
        {"road": lit("A-2"), "timestamp": lit(utc(2025, 3, 1))}
    )
    baseline, with_duplicates = (
        dict(
            incidents.approx_distinct_incidents(df)
            .select("period", "approx_incidents")
            .collect()
        )
        for df in (
            messages_df.coalesce(1),
            messages_df.union(messages_df).repartition(7),
        )
    )
    assert baseline == with_duplicates
    assert baseline["all"] == pytest.approx(300_000, rel=0.05)


def test_approx_percentiles_are_within_rank_tolerance(spark, tables):
    values = defaultdict(list)
    for row in run_statement(tables, "latest_air_readings"):
        for reading in row["hours"]:
            if reading is not None and row["contaminant"] is not None:
                values[row["contaminant"], f"{row['day']:%Y-%m}"].append(reading)
    estimates = air_quality.approx_pollutant_percentiles(spark, tables).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        sorted_values = sorted(values[row.contaminant, row.year_month])
        assert (row.hours, row.max_value) == (len(sorted_values), sorted_values[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            low = math.floor((quantile - 0.001) * row.hours)
            high = math.ceil((quantile + 0.001) * row.hours)
            assert estimate in sorted_values[max(low - 1, 0) : high]


def test_incident_hotspots(spark, tables):
    points = [
        row | {"x": math.floor(row["lon"] * 512), "y": math.floor(row["lat"] * 512)}
        for row in run_statement(tables, "trusted_incident_points")
        if abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180
    ]
    by_cell = group_by(points, "x", "y")
    expected = []
    for region in find_connected_components(
        {
            cell
            for cell, rows in by_cell.items()
            if len(rows) * len(by_cell) >= len(points)
        }
    ):
        rows = [row for cell in region for row in by_cell[cell]]
        expected.append(
            dict(zip(("cell_x", "cell_y"), min(region)))
            | {
                "cells": len(region),
                "incident_points": len(rows),
                "roads": len({row["road"] for row in rows}),
            }
            | {axis: mean(row[axis] for row in rows) for axis in ("lat", "lon")}
        )
    assert_same_rows(roads.incident_hotspots(spark, tables), expected)


def test_station_clusters_converge_and_fit_no_worse_than_daypart_baseline(
    spark, tables, lake_dir
):
    flows = defaultdict(lambda: np.zeros(24))
    for row in run_statement(tables, "trusted_passenger_volume"):
        counts = row["viajeros_subidos"], row["viajeros_bajados"]
        hour_match = re.match(r"([01]\d|2[0-3]):", row["tramo_horario"] or "")
        if hour_match and all(
            count is not None and 0 <= count <= 50_000 for count in counts
        ):
            flows[row["codigo_estacion"]][int(hour_match[1])] += sum(counts)

    stations = models.station_profile_clusters(spark, tables, lake_dir).toPandas()

    assert sorted(stations.codigo_estacion) == sorted(
        code for code, hours in flows.items() if hours.any()
    )
    hourly = np.array([flows[code] for code in stations.codigo_estacion])
    assert (stations.total_flow == hourly.sum(axis=1)).all() and (
        stations.busiest_hour == hourly.argmax(axis=1)
    ).all()
    shares = hourly / hourly.sum(axis=1, keepdims=True)
    centroids = np.array(
        [shares[stations.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids[None], axis=2)
    assert np.allclose(stations.distance, distances[stations.index, stations.cluster])
    assert (distances.argmin(axis=1) == stations.cluster).mean() >= 0.99
    dayparts = np.digitize(stations.busiest_hour, [11, 16, 20])
    baseline_inertia = sum(
        (
            (shares[dayparts == daypart] - shares[dayparts == daypart].mean(axis=0))
            ** 2
        ).sum()
        for daypart in set(dayparts)
    )
    assert (stations.distance**2).sum() <= baseline_inertia + 1e-12
    stored = (
        spark.read.parquet(f"{lake_dir}/exploitation/station_kinds")
        .orderBy("cluster")
        .collect()
    )
    assert np.allclose([row.mean_profile for row in stored], centroids)


@pytest.mark.parametrize(
    ("different", "clusters"), [(0, 0), (1, 1), (3, 3), (4, 4), (9, 4)]
)
def test_cluster_count_when_stations_share_peak_hour(spark, different, clusters):
    rows = [
        (10 * profile_index + copy_index, slot, count, 0)
        for profile_index in range(different)
        for copy_index in range(3)
        for slot, count in (
            ("08:00 - 08:30", 100),
            ("18:00 - 18:30", 7 * profile_index),
            ("24:00", 900),
            (None, 900),
        )
    ]
    schema = "codigo_estacion bigint, tramo_horario string, viajeros_subidos bigint, viajeros_bajados bigint"
    stations = profiles.cluster_profiles(
        profiles.build_hourly_profiles(spark.createDataFrame(rows, schema))
    ).collect()
    assert (len(stations), len({row.cluster for row in stations})) == (
        3 * different,
        clusters,
    )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.65), ("sf0.1", 0.8)]
)
def test_sentiment_model_accuracy_on_held_out_posts(
    spark, data_root, lake_dir, scale, least_accuracy
):
    scored = models.learned_post_sentiment(
        spark, str(data_root / scale), lake_dir
    ).toPandas()

    def get_expected_split(post):
        is_labelled = post["hand_label"] in ("POSITIVE", "NEGATIVE")
        return (
            ("train" if post["received_at"] < utc(2025, 5, 1) else "test")
            if is_labelled
            else "unlabelled"
        )

    posts = run_statement(data_root / scale, "first_complete_posts")
    assert sorted(zip(scored.uri, scored.data_split)) == sorted(
        (post["uri"], get_expected_split(post)) for post in posts
    )
    assert scored.positive_probability.between(0, 1).all()
    accuracy = (scored.sentiment == scored.hand_label)[
        scored.data_split == "test"
    ].mean()
    assert accuracy >= least_accuracy
    assert spark.read.parquet(
        f"{lake_dir}/audit/models/post_sentiment"
    ).first().accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("early_label", [None, "NEGATIVE"])
def test_sentiment_model_does_not_train_on_test_split(spark, input_dir, early_label):
    base_post = {"timestamp": "", "source": "s"}
    early_posts = [
        base_post
        | {"received_at": utc(2025, 4, 1), "text": "tren", "hand_label": early_label}
    ] * 5
    test_posts = [
        base_post
        | {"received_at": utc(2025, 5, 1), "text": text, "hand_label": "POSITIVE"}
        for text in ("nou", "NOU", "")
    ]
    append_input_file(
        input_dir,
        "posts",
        (
            row | {"row_id": n, "uri": str(n)}
            for n, row in enumerate(early_posts + test_posts * 5)
        ),
    )
    scored_df = models.learned_post_sentiment(spark, str(input_dir)).where(
        "data_split = 'test'"
    )
    (probability,) = {row.positive_probability for row in scored_df.collect()}
    assert probability == pytest.approx(0.5, abs=0.25)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_roadworks_model_auc_on_held_out_incidents(spark, data_root, lake_dir, scale):
    scored = models.learned_roadworks_flag(
        spark, str(data_root / scale), lake_dir
    ).toPandas()

    messages = sorted(
        read_rows(data_root / scale, "road_incidents"), key=lambda row: -row["msg_id"]
    )
    first_messages = {
        row["id"]: row for row in messages if row["id"] and row["timestamp"]
    }.values()
    expected = [
        (row["id"], row["received_at"] >= utc(2025, 5, 1), row["type"] == 3)
        for row in first_messages
    ]
    assert sorted(
        zip(scored.incident_id, scored.data_split == "test", scored.is_maintenance)
    ) == sorted(expected)
    assert (
        scored.predicted == (scored.probability >= 0.5)
    ).all() and scored.probability.between(0, 1).all()
    test_set = scored[scored.data_split == "test"]
    positive_scores, negative_scores = (
        test_set.probability[test_set.is_maintenance == label].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None]).mean() + 1) / 2
    assert auc >= 0.87
    report = spark.read.parquet(f"{lake_dir}/audit/models/roadworks").first()
    assert report.area_under_roc == pytest.approx(auc, abs=1e-9)


def test_roadworks_model_excludes_cause_from_features(spark, input_dir):
    type_codes = random.Random(7).choices([2, 3], k=60)
    base_row = {
        "received_at": utc(2025, 4, 1),
        "timestamp": utc(2025, 4, 1),
        "pk_start": math.nan,
        "pk_end": 1.0,
    }
    rows = [
        base_row | {"msg_id": n, "id": n, "type": code, "cause": str(code)}
        for n, code in enumerate(type_codes, start=1)
    ]
    append_input_file(input_dir, "road_incidents", rows)
    assert (
        len(
            {
                row["probability"]
                for row in collect(models.learned_roadworks_flag(spark, str(input_dir)))
            }
        )
        == 1
    )
