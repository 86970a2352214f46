"""Daily totals of user events that arrive as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import scan_json
from quarry.sources.streams import json_stream
from quarry.streaming.runner import drain, per_batch_folder, with_trigger

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
HISTORY = -1  # stands where other totals have the number of their batch


def daily_totals(events: DataFrame) -> DataFrame:
    """Events and summed values per day and type; a missing time or type is a group of its own."""
    return events.groupBy(F.col("ts").cast("date").alias("event_day"), "event_type").agg(
        F.count("*").alias("events"), F.sum("value").alias("total_value")
    )


def load_history(spark: SparkSession, folder: str, out_path: str) -> None:
    """Totals of all JSON files that ``folder`` holds now; loading again replaces them."""
    per_batch_folder(out_path)(daily_totals(scan_json(spark, folder, EVENT_SCHEMA)), HISTORY)


def add_arriving(spark: SparkSession, folder: str, out_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Totals of the JSON files that are new in ``folder``, one set per batch.

    A batch that is repeated after a stop replaces its totals, so no file counts twice.
    """
    publish = per_batch_folder(out_path, lambda batch, _: daily_totals(batch))
    writer = json_stream(spark, folder, EVENT_SCHEMA).writeStream.option("checkpointLocation", checkpoint)
    drain(with_trigger(writer.foreachBatch(publish), trigger).start())


def read_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals of history and all batches, added up."""
    return spark.read.parquet(out_path).groupBy("event_day", "event_type").agg(
        F.sum("events").alias("events"), F.sum("total_value").alias("total_value")
    )
