"""Machine learning jobs. Each training run saves a new model under ``models`` and its metrics under ``audit``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbside.operators import learning, profiles, sentiment
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import materialize
from kerbside.sources.lake import Lake


def station_profile_clusters(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by hourly usage and write each cluster's mean profile."""
    lake = Lake(spark, input_dir, lake_dir)
    stations_df = profiles.cluster_profiles(
        profiles.build_hourly_profiles(TrustedZone(lake).passenger_volume())
    )
    clusters_df = stations_df.groupBy("cluster", "mean_profile").agg(
        count("*").alias("stations")
    )
    lake.table("exploitation/station_kinds").write(clusters_df)
    return stations_df.select(
        "codigo_estacion", "total_flow", "busiest_hour", "cluster", "distance"
    )


def learned_post_sentiment(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on earlier hand-labelled posts, evaluate it on later ones and score all posts."""
    lake = Lake(spark, input_dir, lake_dir)
    examples_df = learning.build_post_examples(TrustedZone(lake).posts())
    probability = col("probability")
    return _train_and_evaluate(
        lake, "post_sentiment", examples_df, learning.POST_SENTIMENT_PARAMS
    ).select(
        "uri",
        "data_split",
        "hand_label",
        probability.alias("positive_probability"),
        sentiment.label(probability >= 0.5).alias("sentiment"),
    )


def learned_roadworks_flag(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a roadworks classifier using only incident time, road, direction and length as features."""
    lake = Lake(spark, input_dir, lake_dir)
    examples_df = learning.build_roadworks_examples(lake.input("road_incidents"))
    return _train_and_evaluate(
        lake, "roadworks", examples_df, learning.ROAD_WORKS_PARAMS
    ).select(
        "incident_id",
        "data_split",
        col("label").alias("is_maintenance"),
        "probability",
        (col("probability") >= 0.5).cast("int").alias("predicted"),
    )


def _train_and_evaluate(
    lake: Lake, name: str, examples_df: DataFrame, params: learning.Hyperparameters
) -> DataFrame:
    """Fit and save a model, write predictions from the reloaded model and report its test set metrics."""
    model_path = f"{lake.root}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    examples_df = materialize(examples_df)
    learning.fit(examples_df, params).save(model_path)
    predictions_df = learning.predict(
        examples_df, LogisticRegressionModel.load(model_path)
    )
    saved_df = lake.table(f"exploitation/{name}_predictions").replace(predictions_df)
    lake.report(
        f"models/{name}",
        learning.evaluate(saved_df).withColumn("model_path", lit(model_path)),
    )
    return saved_df
