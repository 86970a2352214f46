"""Streaming jobs over the camera message log.

Delivery is at least once: a message may arrive again, identical in every column.
Redeliveries are removed by (topic, partition, offset).  A partition may lag behind the
others by any time, so the keys seen stay in the state (RocksDB, on disk) for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.camera import DECODED_COLUMNS, classify_camera_messages
from quarry.functions.times import utc_date
from quarry.sources.catalog import point_table_at
from quarry.streaming.runner import changelog_each_batch, latest_by_key, with_trigger

KEY = ["topic", "partition", "offset"]


def unique_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (same topic, partition and offset)."""
    return stream.dropDuplicates(KEY)


def device_event_counts(stream: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Person events per UTC start date, each message counted once.

    Dates whose count changed are published after every batch (update-mode changelog).
    """
    ev = classify_camera_messages(unique_messages(stream))
    counted = ev.where(~F.col("malformed") & F.coalesce(F.col("has_person"), F.lit(False))
                       & F.col("start_time").isNotNull())
    agg = counted.groupBy(utc_date(F.col("start_time")).alias("start_date")).agg(F.count("*").alias("events"))
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_each_batch(out_path))
    )
    return with_trigger(writer, trigger).start()


def camera_resumable_sink(stream: DataFrame, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Store each message once: decoded rows under ``<out>/decoded``, malformed ones under
    ``<out>/quarantine``, one ``batch_id=<n>`` folder per micro-batch.

    The de-duplication state lives in the checkpoint, and a re-run batch replaces its
    own folders, so stops, restarts and retries leave every message stored once.
    """
    classified = classify_camera_messages(unique_messages(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("malformed")).select(*DECODED_COLUMNS).write.mode("overwrite").parquet(
                f"{out_path}/decoded/batch_id={batch_id}")
            batch.where(F.col("malformed")).select("topic", "partition", "offset", "timestamp", "value").write.mode(
                "overwrite").parquet(f"{out_path}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def read_stored_events(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/decoded").select(*DECODED_COLUMNS)


def merge_offsets(spark: SparkSession, updates: DataFrame, table: str, base_path: str) -> DataFrame:
    """Upsert next offsets per (consumer_group, topic, partition), never moving one back."""
    keys = ["consumer_group", "topic", "partition"]
    if spark.catalog.tableExists(table):
        updates = spark.table(table).unionByName(updates)
    merged = updates.groupBy(*keys).agg(F.max("next_offset").alias("next_offset"))
    point_table_at(spark, merged, table, base_path)
    return spark.table(table)


def offset_report(stream: DataFrame, table: str, base_path: str, checkpoint: str, consumer_group: str = "camera-etl",
                  trigger: dict | None = None) -> StreamingQuery:
    """After each batch, record ``max(offset) + 1`` per topic partition in ``table``.

    Malformed messages count too: they were read.  The merge keeps the larger offset,
    so a replayed or older batch never moves a partition backwards.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        nxt = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        merge_offsets(batch.sparkSession, nxt.select(F.lit(consumer_group).alias("consumer_group"), "topic",
                                                     "partition", "next_offset"), table, base_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def messages_from_offsets(feed: DataFrame, table: str, consumer_group: str = "camera-etl") -> DataFrame:
    """Messages from the next offsets on that ``table`` holds for the group, each once.

    A topic partition without a stored offset is read from its beginning.
    """
    messages = feed.select(*MESSAGE_COLUMNS)
    if feed.sparkSession.catalog.tableExists(table):
        stored = feed.sparkSession.table(table).where(F.col("consumer_group") == consumer_group)
        stored = stored.select(F.col("topic").alias("__topic"), F.col("partition").alias("__partition"), "next_offset")
        same = F.col("topic").eqNullSafe(F.col("__topic")) & F.col("partition").eqNullSafe(F.col("__partition"))
        messages = messages.join(stored, same, "left").where("next_offset IS NULL OR offset >= next_offset").select(*MESSAGE_COLUMNS)
    return messages.dropDuplicates(["topic", "partition", "offset"])


def store_offsets(messages: DataFrame, table: str, base_path: str, consumer_group: str = "camera-etl") -> None:
    """Make the offsets after those of ``messages`` the next ones of the group."""
    following = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    merge_offsets(messages.sparkSession, following.select(F.lit(consumer_group).alias("consumer_group"), "topic", "partition", "next_offset"), table, base_path)


def process_from_offsets(feed: DataFrame, run: int, out_path: str, table: str, base_path: str, consumer_group: str = "camera-etl") -> None:
    """Write what is new in ``feed`` to the folder of ``run``, then store the next offsets.

    A run that stopped in between is repeated under its number: it reads from the same
    offsets and replaces its folder, so no message is lost or doubled.
    """
    path = f"{out_path}/run={run}"
    messages_from_offsets(feed, table, consumer_group).write.mode("overwrite").parquet(path)
    store_offsets(feed.sparkSession.read.parquet(path), table, base_path, consumer_group)


# ---------------------------------------------------------------- runs over a table folder
def _paths(spark, name):
    from quarry.session import work_path

    base = work_path(spark, name)
    return base, f"{base}/out", f"{base}/checkpoint"


def _stream(spark, data_dir):
    from quarry.sources.tables import load_stream

    return load_stream(spark, data_dir, "camera_feed")


def device_event_counts_job(spark, data_dir):
    from quarry.streaming.runner import drain

    _, out, ckpt = _paths(spark, "device_event_counts")
    drain(device_event_counts(_stream(spark, data_dir), out, ckpt))
    return latest_by_key(spark, out, ["start_date"]).select("start_date", "events")


def camera_feed_resumable_sink_job(spark, data_dir):
    from quarry.streaming.runner import drain

    _, out, ckpt = _paths(spark, "camera_sink")
    drain(camera_resumable_sink(_stream(spark, data_dir), out, ckpt))
    return read_stored_events(spark, out)


def offset_report_job(spark, data_dir):
    from quarry.streaming.runner import drain

    base, _, ckpt = _paths(spark, "offset_report")
    table = "camera_offsets_" + base.rsplit("-", 1)[-1]
    drain(offset_report(_stream(spark, data_dir), table, f"{base}/table", ckpt))
    return spark.table(table).select("consumer_group", "topic", "partition", "next_offset")


def _decoded_sql():
    from quarry.plans.camera import CAMERA_DECODED_CTE

    return CAMERA_DECODED_CTE


DEVICE_EVENT_COUNTS_SQL = "WITH " + _decoded_sql() + """,
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM decoded)
SELECT CAST(start_time AS DATE) AS start_date, CAST(count(*) AS BIGINT) AS events FROM d
WHERE has_person AND start_time IS NOT NULL GROUP BY 1
"""

CAMERA_FEED_RESUMABLE_SINK_SQL = "WITH " + _decoded_sql() + """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM decoded
"""

OFFSET_REPORT_SQL = """
SELECT 'camera-etl' AS consumer_group, topic, "partition", max("offset") + 1 AS next_offset
FROM camera_feed GROUP BY topic, "partition"
"""
