"""Job-board jobs over scraped postings (``job_ads``: job, company, location, salary, post_date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import salary_parts
from quarry.functions.text import trim_ws
from quarry.operators.aggregates import share_of_total
from quarry.sources.tables import load_table


def _counted(job_ads: DataFrame) -> DataFrame:
    """Postings with a salary that is not null or blank; repeats count each time."""
    return job_ads.where(F.coalesce(trim_ws(F.col("salary")) != "", F.lit(False)))


def salary_postings(job_ads: DataFrame) -> DataFrame:
    """Postings with the top of their salary range, pay period and amount in 10,000s."""
    max_sal, sal_mode, amount = salary_parts(F.col("salary"))
    return _counted(job_ads).select(
        "job", "company", "location", max_sal.alias("max_sal"), sal_mode.alias("sal_mode"),
        amount.alias("amount_wan"), "post_date",
    )


def salary_postings_job(spark, data_dir):
    return salary_postings(load_table(spark, data_dir, "job_ads"))


_COUNTED_SQL = r"""
counted AS (
  SELECT *, instr(salary, '/') AS slash, instr(salary, '-') AS dash FROM job_ads
  WHERE regexp_replace(salary, '^\s+|\s+$', '', 'g') <> ''),
parts AS (
  SELECT *, CASE WHEN slash > 0 THEN substr(salary, slash + 1) END AS sal_mode,
         CASE WHEN dash > 0 AND slash > dash THEN substr(salary, dash + 1, slash - dash - 1) END AS max_sal
  FROM counted)
"""

SALARY_POSTINGS_SQL = "WITH " + _COUNTED_SQL + r"""
SELECT job, company, location, max_sal, sal_mode,
       CAST(nullif(regexp_extract(max_sal, '([0-9]*\.?[0-9]+)万', 1), '') AS DOUBLE) AS amount_wan, post_date
FROM parts
"""


def yearly_pay_share(job_ads: DataFrame) -> DataFrame:
    """Among counted postings with a pay period, the share stated per year ('年')."""
    _, sal_mode, _ = salary_parts(F.col("salary"))
    rows = _counted(job_ads).select(sal_mode.alias("sal_mode"))
    return share_of_total(rows, F.col("sal_mode") == "年", F.col("sal_mode"),
                          names=("yearly", "with_period", "share"))


def yearly_pay_share_job(spark, data_dir):
    return yearly_pay_share(load_table(spark, data_dir, "job_ads"))


YEARLY_PAY_SHARE_SQL = "WITH " + _COUNTED_SQL + """
SELECT CAST(count(*) FILTER (WHERE sal_mode = '年') AS BIGINT) AS yearly, CAST(count(sal_mode) AS BIGINT) AS with_period,
       CAST(count(*) FILTER (WHERE sal_mode = '年') AS DOUBLE) / nullif(count(sal_mode), 0) AS share
FROM parts
"""
