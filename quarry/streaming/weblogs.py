"""Streaming jobs over access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import split_first
from quarry.functions.weblog import ACCESS_COLUMNS, classify_access_lines
from quarry.session import work_path
from quarry.sources.tables import load_stream
from quarry.streaming.runner import drain, with_trigger


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``folder`` as a stream of ``line`` rows (split at LF only)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", "line")


# Addresses that are blocked unless the caller names others.
BLOCKLIST = [("1.1.1.1", True), ("2.2.2.2", True)]


def split_ip_rest(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(ip, rest): the second '|' field, and the line without it; lines without '|' are dropped."""
    first, after = split_first(F.col(line_col), "|")
    ip = F.substring_index(after, "|", 1)
    rest = F.concat(first, F.substr(after, F.length(ip) + 1))
    return lines.where(after.isNotNull()).select(ip.alias("ip"), rest.alias("rest"))


def drop_blocked(lines: DataFrame, blocklist: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines whose ip is not a blocklist entry with ``blocked`` true.

    The blocklist is a static DataFrame; in a stream-static join it is read again for
    every micro-batch, so updates to it apply from the next batch on.  Entries with
    ``blocked`` false or null block nothing.
    """
    blocked = blocklist.where(F.col("blocked") == F.lit(True)).select(F.col("ip").alias("__blocked_ip")).distinct()
    split = split_ip_rest(lines, line_col)
    return split.join(blocked, split["ip"] == blocked["__blocked_ip"], "left_anti")


def blocked_ip_filter(stream: DataFrame, blocklist: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Pass (ip, rest) of unblocked lines to a file sink with a checkpoint."""
    writer = (
        drop_blocked(stream, blocklist).writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def blocked_ip_filter_job(spark: SparkSession, data_dir: str, blocklist: list[tuple[str, bool | None]] = BLOCKLIST) -> DataFrame:
    """The access log streamed through :func:`blocked_ip_filter`, and what has passed."""
    base = work_path(spark, "blocked_ip_filter")
    blocked = spark.createDataFrame(blocklist, "ip string, blocked boolean")
    drain(blocked_ip_filter(load_stream(spark, data_dir, "access_log"), blocked, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("ip string, rest string").parquet(f"{base}/out")


BLOCKED_IP_FILTER_SQL = """
WITH s AS (SELECT line, instr(line, '|') AS p FROM access_log),
t AS (SELECT substr(line, 1, p - 1) AS head, substr(line, p + 1) AS tail, split_part(substr(line, p + 1), '|', 1) AS ip
      FROM s WHERE p > 0)
SELECT ip, head || substr(tail, length(ip) + 1) AS rest FROM t WHERE ip NOT IN ('1.1.1.1', '2.2.2.2')
"""


def access_ingest(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving lines; parsed rows and rejects go to per-batch folders.

    ``<out>/outcome=parsed|rejected/batch_id=<n>``: a re-run batch replaces its own
    folders, and the checkpoint records which files were consumed, so a stop and
    restart neither loses nor repeats lines.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = classify_access_lines(batch).persist()
        try:
            classified.where(F.col("reject_reason").isNull()).select(*ACCESS_COLUMNS).write.mode("overwrite").parquet(
                f"{out_path}/outcome=parsed/batch_id={batch_id}")
            classified.where(F.col("reject_reason").isNotNull()).select("line", "reject_reason").write.mode(
                "overwrite").parquet(f"{out_path}/outcome=rejected/batch_id={batch_id}")
        finally:
            classified.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/outcome=parsed").select(*ACCESS_COLUMNS)
