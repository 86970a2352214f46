"""Order-line reports (``lineitem``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import load_table


def top_agent_in_period(lineitem: DataFrame, start: str = "1995-03-01", end: str = "1995-03-15") -> DataFrame:
    """Per part, the supplier(s) with the highest total fee on items shipped in [start, end].

    fee = extendedprice x discount, both as the decimals they print as; the product is
    rounded to cents and summed exactly.  The
    ship-date filter is a range on the raw column, so it is pushed into the Parquet scan.
    """
    lo = dt.date.fromisoformat(start)
    hi = dt.date.fromisoformat(end) + dt.timedelta(days=1)
    ship = F.col("l_shipdate")
    in_period = (ship >= F.lit(lo).cast(lineitem.schema["l_shipdate"].dataType)) & (
        ship < F.lit(hi).cast(lineitem.schema["l_shipdate"].dataType)
    )
    printed = lambda name: F.col(name).cast("string").cast("decimal(19,8)")
    fee = F.round(printed("l_extendedprice") * printed("l_discount"), 2)
    totals = (
        lineitem.where(in_period)
        .select("l_partkey", "l_suppkey", fee.alias("fee"))
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("fee").cast("decimal(38,2)").alias("total_fee"))
        .where(F.col("total_fee").isNotNull())
    )
    best = F.max("total_fee").over(Window.partitionBy("l_partkey"))
    return totals.withColumn("__best", best).where(F.col("total_fee") == F.col("__best")).drop("__best")


def top_agent_in_period_job(spark, data_dir):
    return top_agent_in_period(load_table(spark, data_dir, "lineitem"))


TOP_AGENT_IN_PERIOD_SQL = """
WITH f AS (SELECT l_partkey, l_suppkey,
                  round(CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(19,8))
                        * CAST(CAST(l_discount AS VARCHAR) AS DECIMAL(19,8)), 2) AS fee
           FROM lineitem WHERE CAST(l_shipdate AS DATE) BETWEEN DATE '1995-03-01' AND DATE '1995-03-15'),
s AS (SELECT l_partkey, l_suppkey, sum(fee) AS total FROM f GROUP BY ALL HAVING count(fee) > 0)
SELECT l_partkey, l_suppkey, CAST(total AS DECIMAL(38,2)) AS total_fee FROM (
  SELECT *, max(total) OVER (PARTITION BY l_partkey) AS mx FROM s) WHERE total = mx
"""
