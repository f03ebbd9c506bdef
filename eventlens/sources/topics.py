"""Message-topic sources and the decoding of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_values(records: DataFrame) -> DataFrame:
    """Topic records (binary ``value``) as UTF-8 strings, one row per message."""
    return records.select(F.col("value").cast("string").alias("value"))


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream a Kafka topic's messages as strings.

    A consumer group without committed offsets starts at ``starting_offsets``
    (the latest offset by default, so only new messages are read). Needs the
    Kafka connector on the classpath.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return decode_values(records)
