"""Base-station jobs that combine visits or place other records in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.times import compact_time, sql_datetime
from quarry.operators.joins import join_latest
from quarry.operators.windows import running_sum_chunked
from quarry.plans.telecom import LOGIN_COLUMNS, paired_station_events
from quarry.sources.tables import load_table

HOUR_SECONDS = 3600


def login_station(logins: DataFrame, station_log: DataFrame) -> DataFrame:
    """Every login with the station that saw the phone last at or before its time.

    ``connected`` tells whether the phone was entering or leaving there, ``seconds_ago`` how
    long before.  All three are null for a login without a valid time or an earlier record.
    """
    seen = (
        station_log.where(F.col("status").isin("1", "0"))
        .select("phone", F.unix_seconds(compact_time(F.col("time").cast("string"))).alias("seconds"), "status", "station_id")
    )
    timed = logins.select(*LOGIN_COLUMNS[:-1], F.col("status").alias("login_status"),
                          F.unix_seconds(sql_datetime(F.col("login_date"))).alias("login_seconds"))
    found = join_latest(timed, seen, ("phone_num", "phone"), ("login_seconds", "seconds"), ["status", "station_id"], "last")
    return found.select(
        *LOGIN_COLUMNS[:-1], F.col("login_status").alias("status"), "last.station_id",
        (F.col("last.status") == "1").alias("connected"), (F.col("login_seconds") - F.col("last.seconds")).alias("seconds_ago"),
    )


def login_station_job(spark, data_dir):
    return login_station(load_table(spark, data_dir, "logins"), load_table(spark, data_dir, "station_log"))


_EVENTS_SQL = """
v AS (SELECT DISTINCT phone, station_id, status, try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') AS t FROM station_log
      WHERE status IN ('1', '0') AND regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')),
e AS (SELECT * FROM v WHERE t IS NOT NULL)
"""

LOGIN_STATION_SQL = "WITH " + _EVENTS_SQL + """,
l AS (SELECT *, row_number() OVER () AS n,
             CASE WHEN regexp_full_match(login_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(login_date, '%Y-%m-%d %H:%M:%S') END AS lt FROM logins),
b AS (SELECT l.n, max(struct_pack(t := e.t, status := e.status, station_id := e.station_id)) AS last
      FROM l JOIN e ON e.phone = l.phone_num AND e.t <= l.lt GROUP BY l.n)
SELECT phone_num, login_date, terminal, province, l.status, last.station_id AS station_id, last.status = '1' AS connected,
       CAST(epoch(lt) - epoch(last.t) AS BIGINT) AS seconds_ago
FROM l LEFT JOIN b ON l.n = b.n
"""


def station_peak_load(station_log: DataFrame) -> DataFrame:
    """The most phones at each station at one moment, and the first moment with that many.

    Arrivals and departures of the same second are added up first, so a phone that leaves as
    another enters doesn't raise the peak.  The running number of phones is summed hour by
    hour in parallel.
    """
    visits = paired_station_events(station_log).where("__visit")
    change = F.explode(F.array(
        F.struct(F.col("secs").alias("at"), F.lit(1).alias("by")), F.struct(F.col("__n.secs").alias("at"), F.lit(-1).alias("by")),
    ))
    changes = visits.select("station_id", change.alias("c")).groupBy("station_id", "c.at").agg(F.sum("c.by").alias("by"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_SECONDS))
    present = running_sum_chunked(changes, ["station_id"], "hour", ["at"], "by", "phones")
    peaks = present.groupBy("station_id").agg(F.max(F.struct("phones", -F.col("at"))).alias("peak"))
    return peaks.select(
        "station_id", F.col("peak.phones").cast("long").alias("peak_phones"), F.timestamp_seconds(-F.col("peak.col2")).alias("peak_start"),
    ).where("peak_phones > 0")


def station_peak_load_job(spark, data_dir):
    return station_peak_load(load_table(spark, data_dir, "station_log"))


STATION_PEAK_LOAD_SQL = "WITH " + _EVENTS_SQL + """,
o AS (SELECT *, lead(status) OVER w AS ns, lead(t) OVER w AS nt FROM e
      WINDOW w AS (PARTITION BY phone, station_id ORDER BY t, status DESC)),
visit AS (SELECT station_id, t AS a, nt AS b FROM o WHERE status = '1' AND ns = '0' AND nt > t),
load AS (SELECT m.station_id, m.a AS moment, count(*) AS phones
         FROM (SELECT DISTINCT station_id, a FROM visit) m
         JOIN visit v ON v.station_id IS NOT DISTINCT FROM m.station_id AND v.a <= m.a AND m.a < v.b GROUP BY ALL)
SELECT station_id, CAST(max(phones) AS BIGINT) AS peak_phones, arg_max(moment, (phones, -epoch(moment))) AS peak_start
FROM load GROUP BY station_id
"""
