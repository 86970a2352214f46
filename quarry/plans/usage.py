"""Product-usage reports (``product_usage``: product_code, event_date, duration minutes).

One product holds a large share of rows, also within a day, so running totals and moving means
are computed per product, day and range of durations, and stitched together at the edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import arg_extrema, describe_column
from quarry.operators.resampling import mean_intervals
from quarry.operators.windows import moving_avg_chunked, quantile_part, running_sum_chunked
from quarry.sources.tables import load_table

def usage_order() -> list:
    """Row order within a product: date, then duration ascending with nulls first."""
    return [F.col("event_date"), F.col("duration").asc_nulls_first()]


def _usage(spark, data_dir):
    return load_table(spark, data_dir, "product_usage")


def _in_chunks(usage: DataFrame) -> DataFrame:
    """The rows with a ``chunk`` in which they are put in order: day and range of durations."""
    rows = usage.select("product_code", "event_date", "duration")
    return rows.withColumn("chunk", F.struct("event_date", quantile_part(rows, "duration").alias("part")))


def usage_running_total(usage: DataFrame) -> DataFrame:
    """Running total of non-null durations per product in (date, duration) order."""
    out = running_sum_chunked(_in_chunks(usage), ["product_code"], "chunk", usage_order(), "duration", "running_total")
    return out.select("product_code", "event_date", "duration", "running_total")


def usage_running_total_job(spark, data_dir):
    return usage_running_total(_usage(spark, data_dir))


USAGE_RUNNING_TOTAL_SQL = """
SELECT product_code, event_date, duration,
       coalesce(sum(duration) OVER (PARTITION BY product_code ORDER BY event_date, duration NULLS FIRST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_total
FROM product_usage
"""


def usage_moving_average(usage: DataFrame, before: int = 2, after: int = 2) -> DataFrame:
    """Centred moving mean of non-null durations over rows -before..+after per product."""
    out = moving_avg_chunked(_in_chunks(usage), ["product_code"], "chunk", usage_order(), "duration", before, after,
                             "moving_avg")
    return out.select("product_code", "event_date", "duration", "moving_avg")


def usage_moving_average_job(spark, data_dir):
    return usage_moving_average(_usage(spark, data_dir))


USAGE_MOVING_AVERAGE_SQL = """
SELECT product_code, event_date, duration,
       avg(duration) OVER (PARTITION BY product_code ORDER BY event_date, duration NULLS FIRST
                           ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS moving_avg
FROM product_usage
"""


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Totals per (product, day), per product and overall; level 0, 1, 2."""
    level = (F.grouping("product_code") + F.grouping("event_date")).cast("int")
    return usage.rollup("product_code", "event_date").agg(
        level.alias("level"), F.sum("duration").alias("total_duration"), F.count("*").alias("records")
    ).select("product_code", "event_date", "level", "total_duration", "records")


def usage_rollup_job(spark, data_dir):
    return usage_rollup(_usage(spark, data_dir))


USAGE_ROLLUP_SQL = """
SELECT product_code, event_date, CAST(grouping(product_code) + grouping(event_date) AS INTEGER) AS level,
       sum(duration) AS total_duration, CAST(count(*) AS BIGINT) AS records
FROM product_usage GROUP BY ROLLUP (product_code, event_date)
"""


def month_days(year: int, month: int) -> list[str]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((nxt - first).days)]


def usage_pivot(usage: DataFrame, year: int = 2024, month: int = 3) -> DataFrame:
    """One row per product, one column per day of the month: summed duration, 0 if none.

    The pivot values are given, so Spark does not run a job to discover them.
    """
    days = month_days(year, month)
    wide = (
        usage.withColumn("day", F.date_format("event_date", "yyyy-MM-dd"))
        .groupBy("product_code")
        .pivot("day", days)
        .agg(F.sum("duration"))
    )
    return wide.fillna(0.0, subset=days)


def usage_unpivot(wide: DataFrame) -> DataFrame:
    """Wide per-day table back to (product_code, event_date, total_duration) rows."""
    days = [c for c in wide.columns if c != "product_code"]
    long = wide.unpivot(["product_code"], days, "day", "total_duration")
    return long.select("product_code", F.to_date("day").alias("event_date"),
                       F.col("total_duration").cast("double").alias("total_duration"))


def usage_unpivot_job(spark, data_dir):
    return usage_unpivot(usage_pivot(_usage(spark, data_dir)))


USAGE_UNPIVOT_SQL = """
WITH p AS (SELECT DISTINCT product_code FROM product_usage),
d AS (SELECT CAST(range AS DATE) AS event_date FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY)),
s AS (SELECT product_code, event_date, sum(duration) AS t FROM product_usage GROUP BY ALL)
SELECT p.product_code, d.event_date, coalesce(s.t, 0.0) AS total_duration
FROM p CROSS JOIN d LEFT JOIN s ON s.product_code = p.product_code AND s.event_date = d.event_date
"""


def usage_describe(usage: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of non-null durations (one row each)."""
    return describe_column(usage, "duration")


def usage_describe_job(spark, data_dir):
    return usage_describe(_usage(spark, data_dir))


USAGE_DESCRIBE_SQL = """
SELECT * FROM (VALUES
  ('count', (SELECT CAST(count(duration) AS DOUBLE) FROM product_usage)),
  ('mean', (SELECT avg(duration) FROM product_usage)),
  ('stddev', (SELECT stddev_samp(duration) FROM product_usage)),
  ('min', (SELECT min(duration) FROM product_usage)),
  ('max', (SELECT max(duration) FROM product_usage))) AS t(statistic, value)
"""


def usage_mean_intervals_job(spark, data_dir):
    """Mean duration per product with its 95 percent interval from 500 resamplings."""
    return mean_intervals(_usage(spark, data_dir), "product_code", "duration")


def usage_extremes(usage: DataFrame) -> DataFrame:
    """Per product: longest and shortest duration and the earliest date of each."""
    out = arg_extrema(usage, ["product_code"], "duration", "event_date")
    return out.select(
        "product_code", "max_duration", F.col("max_event_date").alias("max_date"), "min_duration",
        F.col("min_event_date").alias("min_date"),
    )


def usage_extremes_job(spark, data_dir):
    return usage_extremes(_usage(spark, data_dir))


USAGE_EXTREMES_SQL = """
WITH m AS (SELECT product_code, max(duration) AS mx, min(duration) AS mn FROM product_usage
           WHERE duration IS NOT NULL GROUP BY 1)
SELECT m.product_code, mx AS max_duration,
       (SELECT min(event_date) FROM product_usage u WHERE u.product_code = m.product_code AND u.duration = mx) AS max_date,
       mn AS min_duration,
       (SELECT min(event_date) FROM product_usage u WHERE u.product_code = m.product_code AND u.duration = mn) AS min_date
FROM m
"""


def usage_pivot_job(spark, data_dir):
    return usage_pivot(_usage(spark, data_dir))


USAGE_PIVOT_SQL = "PIVOT (SELECT product_code, strftime(event_date, '%Y-%m-%d') AS day, duration FROM product_usage) " \
    "ON day IN (" + ", ".join(
        f"'{d}'" for d in month_days(2024, 3)) + ") USING coalesce(sum(duration), 0.0) GROUP BY product_code"
