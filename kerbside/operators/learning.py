"""Binary classifiers trained and evaluated on a time-based train/test split."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    format_string,
    isnotnull,
    isnull,
    log2,
    weekday,
    when,
)

from kerbside.functions.numbers import nan_to_null
from kerbside.functions.text import clean_text, words
from kerbside.functions.times import to_utc_date, utc_hour
from kerbside.operators.incidents import UNKNOWN_ID
from kerbside.operators.rows import first_per_key
from kerbside.operators.sentiment import NEGATIVE, POSITIVE

TEST_SPLIT_START = datetime(2025, 5, 1, tzinfo=UTC)
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
ROAD_WORKS_TYPE = 3


@dataclass(frozen=True)
class Hyperparameters:
    """The number of hashed features, the regularisation strength and the elastic net L1 ratio."""

    features: int
    penalty: float
    l1_share: float = 0.0


# Few words in a post predict its sentiment, which favours L1 sparsity, whereas every incident feature may contribute.
POST_SENTIMENT_PARAMS = Hyperparameters(features=2**16, penalty=0.04, l1_share=0.5)
ROAD_WORKS_PARAMS = Hyperparameters(features=2**14, penalty=0.02)


def _data_split(test_start: datetime) -> Column:
    return (
        when(isnull("label"), UNLABELLED)
        .when(col("received_at") < test_start, TRAIN)
        .otherwise(TEST)
    )


def build_post_examples(
    posts: DataFrame, test_start: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Build examples from cleaned posts, with words as ``traits`` and a ``label`` of 1 for a positive hand label."""
    label = when(col("hand_label") == POSITIVE, 1).when(
        col("hand_label") == NEGATIVE, 0
    )
    return posts.withColumn("label", label).select(
        "uri",
        _data_split(test_start).alias("data_split"),
        "hand_label",
        "label",
        words(clean_text(col("text"))).alias("traits"),
    )


def build_roadworks_examples(
    messages: DataFrame, test_start: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Build an example from each incident's first timestamped message, with a ``label`` of 1 for road works.

    Cause and description are excluded from ``traits`` to avoid target leakage.
    """
    valid_messages = messages.filter((col("id") != UNKNOWN_ID) & isnotnull("timestamp"))
    length_km = nan_to_null(F.abs(col("pk_end") - col("pk_start")))
    features = {
        "hour": utc_hour(col("timestamp")),
        "weekday": weekday(to_utc_date(col("timestamp"))),
        "road": col("road"),
        "direction": col("direction"),
        "stretch": floor(2 * log2(1 + length_km)),
    }
    return (
        first_per_key(valid_messages, ["id"], "msg_id")
        .withColumn("label", (col("type") == ROAD_WORKS_TYPE).cast("int"))
        .select(
            col("id").alias("incident_id"),
            _data_split(test_start).alias("data_split"),
            "label",
            array(
                *(
                    format_string(f"{name}=%s", value)
                    for name, value in features.items()
                )
            ).alias("traits"),
        )
    )


def _with_features(examples: DataFrame, num_features: int) -> DataFrame:
    # Feature hashing needs no vocabulary, so the model size is fixed and unseen features are neutral.
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    ).transform(examples)


def fit(examples: DataFrame, params: Hyperparameters) -> LogisticRegressionModel:
    """Fit a logistic regression to the training examples."""
    # One empty example per class keeps the fit well defined when the data has only one class, or no labels at all.
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), array().cast("array<string>").alias("traits")
    )
    training = (
        examples.filter(col("data_split") == TRAIN)
        .select("label", "traits")
        .unionByName(placeholders)
    )
    regression = LogisticRegression(
        regParam=params.penalty, elasticNetParam=params.l1_share, tol=1e-4
    )
    return regression.fit(_with_features(training, params.features))


def predict(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace each example's ``traits`` with the predicted ``probability`` that its label is 1."""
    scored = model.transform(_with_features(examples, model.numFeatures))
    return scored.select(
        *examples.drop("traits").columns,
        vector_to_array("probability")[1].alias("probability"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of test set metrics: row count, accuracy and area under the ROC curve."""
    held_out = predictions.filter(col("data_split") == TEST)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(held_out)
    is_correct = (col("probability") >= 0.5) == (col("label") == 1)
    return held_out.agg(
        count("*").alias("test_rows"),
        avg(is_correct.cast("double")).alias("accuracy"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
