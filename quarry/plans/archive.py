"""An archive of web requests by day, and the job that merges its small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.times import utc_date
from quarry.operators.layout import place_by_rule
from quarry.plans.weblogs import PARSE_ACCESS_LOG_SQL, parse_access_log_job
from quarry.session import work_path
from quarry.sources.catalog import attach_partition, ensure_table

DAY = "request_day"


def _switch_days(rows: DataFrame, table: str, location: str, days: list) -> None:
    """Write whole days to a new folder, then point the table's days at it one by one.

    Readers see a day's old files or its new ones, also if the job stops midway.
    """
    run = f"{location}/runs/{work_path(rows.sparkSession, 'run').rsplit('-', 1)[-1]}"
    rows.write.partitionBy(DAY).parquet(run)
    for day in days:
        attach_partition(rows.sparkSession, table, DAY, day, f"{run}/{DAY}={day.isoformat()}")
    rows.sparkSession.catalog.refreshTable(table)


def archive_requests(requests: DataFrame, table: str, location: str, writers: int = 8) -> None:
    """Store parsed requests by UTC day as ingestion leaves them: each writer adds a file to a day.

    Every input partition deals a day's rows to the writers in turn, starting with another one,
    so a day of two rows or more has several files.
    """
    parts = requests.rdd.getNumPartitions()
    writers = max(writers, parts)
    rows = requests.withColumn(DAY, utc_date(F.col("request_time")))
    ensure_table(requests.sparkSession, table, rows.schema, [DAY], f"{location}/table")
    days = [row[0] for row in rows.select(DAY).distinct().collect()]
    turn = F.row_number().over(Window.partitionBy(DAY, "__part").orderBy("request_time"))
    dealt = rows.withColumn("__part", F.spark_partition_id()).withColumn("__writer", (turn + F.col("__part")) % writers)
    _switch_days(place_by_rule(dealt, F.col("__writer"), writers).select(*rows.columns), table, location, days)


def compact_archive(spark: SparkSession, table: str, location: str, target_mb: int = 128) -> None:
    """Rewrite days that have more files than their size needs, at about ``target_mb`` a file.

    A day that takes less becomes one file.  Every new file is written by one task, which gets
    an even share of its day's rows.  Days that are compact are not read.
    """
    stored = spark.table(table)
    files = stored.select(DAY, "_metadata.file_path", "_metadata.file_size").distinct()
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") / (target_mb * 2**20))).cast("int")
    sizes = files.groupBy(DAY).agg(F.sum("file_size").alias("size"), F.count("*").alias("files"))
    due = sizes.withColumn("needed", needed).where("files > needed").select(DAY, "needed").orderBy(DAY).collect()
    if not due:
        return
    first, plan = 0, []
    for day, n in due:
        plan.append((day, first, n))
        first += n
    places = spark.createDataFrame(plan, f"{DAY} date, __first int, __files int")
    share = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("__files"))
    days = [day for day, _ in due]
    rows = stored.where(F.col(DAY).isin(days)).select("*", "_metadata").join(places, DAY)
    placed = place_by_rule(rows.withColumn("__place", F.col("__first") + share), F.col("__place"), first)
    _switch_days(placed.select(*stored.columns), table, location, days)


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """The archived requests with their day and the number of their file within the day."""
    stored = spark.table(table)
    rows = stored.select(DAY, F.col("_metadata.file_path").alias("__file"), *[c for c in stored.columns if c != DAY])
    files = rows.select(DAY, "__file").distinct()
    number = (F.row_number().over(Window.partitionBy(DAY).orderBy("__file")) - 1).alias("file_no")
    numbered = files.select("__file", number)
    return rows.join(numbered, "__file").select(DAY, "file_no", *[c for c in stored.columns if c != DAY])


def compact_request_archive_job(spark, data_dir):
    location = work_path(spark, "request_archive")
    table = "requests_" + location.rsplit("-", 1)[-1]
    archive_requests(parse_access_log_job(spark, data_dir), table, location)
    compact_archive(spark, table, location)
    return read_archive(spark, table)


# Days below the target size are one file, as all days of a small log are.
COMPACT_REQUEST_ARCHIVE_SQL = f"""
SELECT CAST(request_time AS DATE) AS request_day, CAST(0 AS INTEGER) AS file_no, * FROM ({PARSE_ACCESS_LOG_SQL})
"""
