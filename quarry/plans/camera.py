"""Camera message-log jobs (``camera_feed``: topic, partition, offset, timestamp, key, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.camera import classify_camera_messages, decoded_events, malformed_messages
from quarry.session import work_path
from quarry.sources.tables import load_table


def decode_camera_feed(spark: SparkSession, messages: DataFrame, location: str) -> DataFrame:
    """Decode every delivered message (redeliveries included) in one pass.

    Decoded rows and malformed messages (kept with topic, partition, offset and raw
    value) are written side by side under ``location`` as ``outcome=decoded`` and
    ``outcome=quarantine``; the decoded rows are returned.
    """
    classified = classify_camera_messages(messages)
    outcome = F.when(F.col("malformed"), F.lit("quarantine")).otherwise(F.lit("decoded"))
    classified.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(location)
    return decoded_events(_written(spark, location))


def _written(spark: SparkSession, location: str) -> DataFrame:
    """All written messages; with the schema declared, an outcome without rows is just empty."""
    empty = spark.createDataFrame([], "topic string, partition int, offset long, timestamp timestamp, value binary")
    schema = classify_camera_messages(empty).drop("malformed").schema.add("outcome", "string")
    return spark.read.schema(schema).parquet(location).withColumn("malformed", F.col("outcome") == "quarantine")


def read_camera_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return malformed_messages(_written(spark, location))


def decode_camera_feed_job(spark, data_dir):
    messages = load_table(spark, data_dir, "camera_feed", spread_narrow=True)
    return decode_camera_feed(spark, messages, work_path(spark, "camera_decode"))


def camera_quarantine_job(spark, data_dir):
    """Malformed messages with their place in the message log and their raw value."""
    location = work_path(spark, "camera_decode")
    decode_camera_feed(spark, load_table(spark, data_dir, "camera_feed", spread_narrow=True), location)
    return read_camera_quarantine(spark, location).select("topic", "partition", "offset", "value")


CAMERA_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", value FROM camera_feed
WHERE CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) <> 'OBJECT' ELSE true END
"""

CAMERA_DECODED_CTE = r"""
msgs AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM camera_feed),
ok AS (SELECT *, json_extract_string(v, '$.devices.cameras.last_event') IS NOT NULL AS has_ev FROM msgs
       WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(v, '$.devices.cameras.device_id') AS device_id,
         CASE json_extract_string(v, '$.devices.cameras.last_event.has_sound') WHEN 'true' THEN true WHEN 'false' THEN false END AS has_sound,
         CASE json_extract_string(v, '$.devices.cameras.last_event.has_motion') WHEN 'true' THEN true WHEN 'false' THEN false END AS has_motion,
         CASE json_extract_string(v, '$.devices.cameras.last_event.has_person') WHEN 'true' THEN true WHEN 'false' THEN false END AS has_person,
         CASE WHEN regexp_full_match(json_extract_string(v, '$.devices.cameras.last_event.start_time'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
              THEN try_strptime(json_extract_string(v, '$.devices.cameras.last_event.start_time'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS start_time,
         CASE WHEN regexp_full_match(json_extract_string(v, '$.devices.cameras.last_event.end_time'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
              THEN try_strptime(json_extract_string(v, '$.devices.cameras.last_event.end_time'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS end_time
  FROM ok)
"""

DECODE_CAMERA_FEED_SQL = "WITH " + CAMERA_DECODED_CTE + "SELECT * FROM decoded"
