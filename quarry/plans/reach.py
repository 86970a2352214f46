"""Users reached by ads, from one stored partial result per ad and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.times import epoch_millis_time, utc_date
from quarry.session import work_path
from quarry.sources.catalog import attach_partition, ensure_table
from quarry.sources.tables import load_table

# 2^14 registers: a standard error of 0.8 percent in at most 16 KB, less for few users.
SKETCH_SIZE = 14
REACH_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()), T.StructField("users", T.BinaryType()), T.StructField("day", T.DateType()),
])


def daily_reach(ad_log: DataFrame) -> DataFrame:
    """Per ad and UTC day a mergeable sketch of its distinct users; rows without a valid time are left out."""
    # Sketches skip empty texts, but an empty user id counts as one.
    user = F.concat(F.lit("u"), F.col("user_id"))
    days = ad_log.select("ad_id", user.alias("user"), utc_date(epoch_millis_time(F.col("ts"))).alias("day"))
    return days.where("day is not null").groupBy("ad_id", "day").agg(F.hll_sketch_agg("user", F.lit(SKETCH_SIZE)).alias("users"))


def add_to_reach(ad_log: DataFrame, table: str, location: str) -> None:
    """Merge the records of a load into the stored results of their days.

    Earlier records are not read again, and a load that is repeated changes nothing.  A day's
    new files are complete before the table is pointed at them.
    """
    spark = ad_log.sparkSession
    ensure_table(spark, table, REACH_SCHEMA, ["day"], f"{location}/table")
    new = daily_reach(ad_log).checkpoint()
    days = [row[0] for row in new.select("day").distinct().collect()]
    stored = spark.table(table).where(F.col("day").isin(days)) if days else spark.table(table).limit(0)
    merged = new.unionByName(stored).groupBy("ad_id", "day").agg(F.hll_union_agg("users").alias("users"))
    run = f"{location}/runs/{work_path(spark, 'run').rsplit('-', 1)[-1]}"
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(run)
    for day in days:
        attach_partition(spark, table, "day", day, f"{run}/day={day.isoformat()}")
    spark.catalog.refreshTable(table)


def reach_over_days(stored: DataFrame, days: int = 7) -> DataFrame:
    """Per ad and day, about how many users it reached in the ``days`` days up to that day."""
    last_days = Window.partitionBy("ad_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = stored.withColumn("merged", F.hll_union_agg("users").over(last_days))
    return merged.select("ad_id", "day", F.hll_sketch_estimate("merged").alias(f"users_{days}d"))


def weekly_ad_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = work_path(spark, "ad_reach")
    table = "ad_reach_" + location.rsplit("-", 1)[-1]
    add_to_reach(load_table(spark, data_dir, "ad_log"), table, location)
    return reach_over_days(spark.table(table))
