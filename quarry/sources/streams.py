"""Streaming sources: message-broker topics, sockets and arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as (topic, partition, offset, timestamp, key, value) rows.

    Needs the Kafka connector on the classpath.  Offsets are tracked in the query's
    checkpoint, so a restarted query continues where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent to a TCP socket (for demonstrations; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def decode_text_value(messages: DataFrame) -> DataFrame:
    """Message key and value bytes as UTF-8 text, keeping the log position columns."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def encode_messages(df: DataFrame, key: str, value_cols: list[str], sep: str = "::") -> DataFrame:
    """(key, value) text columns for a topic sink: value is ``value_cols`` joined by ``sep``."""
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.concat_ws(sep, *[F.col(c).cast("string") for c in value_cols]).alias("value"),
    )


def json_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON-lines files of ``folder`` as a stream; file streams need a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)
