"""Streaming jobs over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.text import word_counts
from quarry.streaming.runner import per_batch_folder, with_trigger


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``folder`` as a stream of ``value`` lines (split at LF only)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def running_word_count(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time word counts; every batch publishes the full table, for ``read_newest``."""
    writer = (
        word_counts(lines).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch_folder(out_path))
    )
    return with_trigger(writer, trigger).start()


def per_batch_word_count(lines: DataFrame, out_path: str, checkpoint: str, min_length: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch alone (``batch_id``, word, count).

    ``min_length`` keeps only words longer than that many characters.
    """

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        c = word_counts(batch)
        if min_length is not None:
            c = c.where(F.length("word") > min_length)
        return c.select(F.lit(batch_id).cast("long").alias("batch_id"), "word", "count")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch_folder(out_path, count))
    return with_trigger(writer, trigger).start()


def archive_lines(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive every arriving line as text files (file sink: exactly once via its log)."""
    writer = lines.writeStream.format("text").option("path", out_path).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_archive(spark: SparkSession, out_path: str) -> DataFrame:
    """Committed archive lines (the sink's log hides files of unfinished batches)."""
    return spark.read.option("lineSep", "\n").text(out_path).withColumnRenamed("value", "line")
