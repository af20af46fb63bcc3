"""Kafka source and sink, as an alternative to file streams. Requires the Spark Kafka connector on the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

MAX_TOPIC_PARTITIONS = 2**12


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    feed: str,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a topic from its ``earliest`` or ``latest`` offsets, as deliveries for ``Intake(source=...)``."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return to_deliveries(
        spark.readStream.format("kafka").options(**options).load(), feed
    )


def to_deliveries(records_df: DataFrame, feed: str) -> DataFrame:
    """Convert Kafka records to feed deliveries. IDs are unique and increase with the offset within each partition."""
    return records_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("payload_id"),
        col("timestamp").alias("received_at"),
        lit(feed).alias("feed"),
        col("key").cast("string").alias("request"),
        col("value").cast("string").alias("body"),
    )


def to_incident_messages(deliveries: DataFrame) -> DataFrame:
    """Convert single-incident deliveries to messages for the incident relay consumer's ``Intake(source=...)``."""
    return deliveries.select(
        "payload_id", lit(0).alias("item_index"), col("body").alias("value")
    )


def make_topic_writer(
    bootstrap_servers: str, topic: str
) -> Callable[[DataFrame], None]:
    """Create a ``forward`` callback for the publishing jobs. Delivery is at-least-once: retried batches are resent."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    return (
        lambda messages_df: messages_df.select("value")
        .write.format("kafka")
        .options(**options)
        .save()
    )
