"""Telecom jobs over app logins and base-station connection logs.

``logins``: phone_num, login_date, terminal, province, status.
``station_log``: phone, time (yyyyMMddHHmmss digits), station_id, status ('1' enter,
'0' exit); ``stations``: station_id, x, y.

One phone holds several percent of both logs.  Per-phone ordering work is therefore
split by minute (see :func:`quarry.operators.windows.next_value_chunked`), and dwell times
are computed per (phone, station) so that a hot phone is spread over its stations.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import norm_key
from quarry.functions.times import compact_time, sql_datetime, utc_date
from quarry.operators.aggregates import count_by_value
from quarry.operators.joins import cogroup
from quarry.operators.ordering import top_k
from quarry.operators.udfs import map_batches
from quarry.operators.windows import next_value_chunked
from quarry.session import work_path
from quarry.sources.catalog import attach_partition, ensure_table, point_table_at
from quarry.sources.jdbc import DERBY_DRIVER, scan_jdbc, write_jdbc
from quarry.sources.tables import load_table, table_path

LOGINS_SCHEMA = T.StructType(
    [
        T.StructField("phone_num", T.StringType()),
        T.StructField("login_date", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]
)
LOGIN_COLUMNS = [f.name for f in LOGINS_SCHEMA.fields]
LOCAL_DB = "jdbc:derby:memory:quarry_logins;create=true"


def _logins(spark, data_dir):
    return load_table(spark, data_dir, "logins")


def _stations_log(spark, data_dir):
    return load_table(spark, data_dir, "station_log")


# ---------------------------------------------------------------- ingest
def ingest_logins(spark: SparkSession, path: str, table: str, quarantine_table: str, location: str,
                  load: str) -> dict:
    """Load login records (declared schema) into ``table`` partitioned by login_day.

    One pass: rows whose login_date is a valid ``yyyy-MM-dd HH:mm:ss`` UTC time are
    written with the terminal trimmed and lower-cased under ``outcome=valid/login_day=<day>``
    of a new run folder; the others, unchanged, under ``outcome=quarantine``.  The run's
    days are attached to ``table`` (re-loaded days are switched to the new files).  The
    quarantine table has one partition per ``load``: repeating a load replaces its own rows
    and keeps those of others.  Returns rows read, written and quarantined.
    """
    raw = spark.read.schema(LOGINS_SCHEMA).parquet(path)
    t = sql_datetime(F.col("login_date"))
    ok = t.isNotNull()
    rows = raw.select(
        "phone_num", t.alias("login_time"), "login_date",
        F.when(ok, norm_key(F.col("terminal"))).otherwise(F.col("terminal")).alias("terminal"),
        "province", "status",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
        utc_date(t).alias("login_day"),
    )
    kept = F.col("outcome") == "valid"
    obs = Observation(f"{table}_ingest")
    rows = rows.observe(
        obs, F.count("*").alias("read"), F.count_if(kept).alias("written"), F.count_if(~kept).alias("quarantined"),
        F.array_sort(F.collect_set("login_day")).alias("days"),
    )
    run = f"{location}/runs/{work_path(spark, 'run').rsplit('-', 1)[-1]}"
    rows.hint("rebalance", "outcome", "login_day").write.partitionBy("outcome", "login_day").parquet(run)
    report = obs.get
    schema = T.StructType([
        T.StructField("phone_num", T.StringType()), T.StructField("login_time", T.TimestampType()),
        T.StructField("terminal", T.StringType()), T.StructField("province", T.StringType()),
        T.StructField("status", T.IntegerType()), T.StructField("login_day", T.DateType()),
    ])
    ensure_table(spark, table, schema, ["login_day"], f"{location}/logins")
    for day in report["days"]:
        attach_partition(spark, table, "login_day", day, f"{run}/outcome=valid/login_day={day.isoformat()}")
    quarantine_rows = f"{run}/outcome=quarantine/login_day=__HIVE_DEFAULT_PARTITION__"
    if not report["quarantined"]:
        spark.createDataFrame([], LOGINS_SCHEMA).write.parquet(quarantine_rows)
    q_schema = T.StructType(LOGINS_SCHEMA.fields + [T.StructField("load", T.StringType())])
    ensure_table(spark, quarantine_table, q_schema, ["load"], f"{location}/quarantine")
    attach_partition(spark, quarantine_table, "load", load, quarantine_rows)
    spark.catalog.refreshTable(table)
    spark.catalog.refreshTable(quarantine_table)
    return {"read": report["read"], "written": report["written"], "quarantined": report["quarantined"]}


def _ingested(spark, data_dir) -> tuple[str, str]:
    """Load the folder's logins into new tables; their names: logins, quarantine."""
    location = work_path(spark, "logins_ingest")
    suffix = location.rsplit("-", 1)[-1]
    table, quarantine = f"logins_{suffix}", f"logins_quarantine_{suffix}"
    ingest_logins(spark, table_path(data_dir, "logins"), table, quarantine, location, load="logins")
    return table, quarantine


def ingest_logins_job(spark, data_dir):
    logins = spark.table(_ingested(spark, data_dir)[0])
    return logins.select("phone_num", "login_time", "login_day", "terminal", "province", "status")


def login_quarantine_job(spark, data_dir):
    """The login records that the ingest sets aside for their missing or invalid time."""
    return spark.table(_ingested(spark, data_dir)[1]).select(*LOGIN_COLUMNS)


LOGIN_QUARANTINE_SQL = r"""
SELECT phone_num, login_date, terminal, province, status FROM logins
WHERE login_date IS NULL OR NOT regexp_full_match(login_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(login_date, '%Y-%m-%d %H:%M:%S') IS NULL
"""


def phone_codes(secret: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that replaces the phone numbers of a batch by their HMAC-SHA-256 under ``secret``."""

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        phones = batch.column(0).to_pylist()
        codes = [None if p is None else hmac.new(secret.encode(), p.encode(), "sha256").hexdigest() for p in phones]
        return pa.RecordBatch.from_arrays([pa.array(codes, pa.string()), *batch.columns[1:]], ["phone_code", *LOGIN_COLUMNS[1:]])

    return code


def pseudonymised_logins(
    logins: DataFrame, secret: str = "demo-key", replace: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> DataFrame:
    """Login records with a code in place of the phone number.

    ``replace`` may be any function that takes a batch of login records and returns one with
    ``phone_code`` as its first column; by default it is :func:`phone_codes` with ``secret``.
    """
    fields = [T.StructField("phone_code", T.StringType()), *LOGINS_SCHEMA.fields[1:]]
    return map_batches(logins.select(*LOGIN_COLUMNS), replace or phone_codes(secret), T.StructType(fields))


def pseudonymised_logins_job(spark, data_dir):
    return pseudonymised_logins(_logins(spark, data_dir))


INGEST_LOGINS_SQL = r"""
SELECT phone_num, strptime(login_date, '%Y-%m-%d %H:%M:%S') AS login_time,
       CAST(strptime(login_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS login_day,
       lower(regexp_replace(terminal, '^\s+|\s+$', '', 'g')) AS terminal, province, status
FROM logins
WHERE regexp_full_match(login_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(login_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


# ---------------------------------------------------------------- login reports
def login_record_frequency(logins: DataFrame) -> DataFrame:
    """Occurrences of each distinct whole record (nulls equal to nulls)."""
    return count_by_value(logins.select(*LOGIN_COLUMNS), "occurrences")


def login_record_frequency_job(spark, data_dir):
    return login_record_frequency(_logins(spark, data_dir))


LOGIN_RECORD_FREQUENCY_SQL = """
SELECT phone_num, login_date, terminal, province, status, CAST(count(*) AS BIGINT) AS occurrences
FROM logins GROUP BY ALL
"""


def login_status_by_province(logins: DataFrame) -> DataFrame:
    """Per province: successes (1), failures (0), unknown (null/other); null when none."""
    s = F.col("status")
    return logins.groupBy("province").agg(
        F.sum(F.when(s == 1, F.lit(1))).alias("successes"),
        F.sum(F.when(s == 0, F.lit(1))).alias("failures"),
        F.sum(F.when(s.isNull() | ~s.isin(0, 1), F.lit(1))).alias("unknown"),
    )


def login_status_by_province_job(spark, data_dir):
    return login_status_by_province(_logins(spark, data_dir))


LOGIN_STATUS_BY_PROVINCE_SQL = """
SELECT province, CAST(sum(CASE WHEN status = 1 THEN 1 END) AS BIGINT) AS successes,
       CAST(sum(CASE WHEN status = 0 THEN 1 END) AS BIGINT) AS failures,
       CAST(sum(CASE WHEN status IS NULL OR status NOT IN (0, 1) THEN 1 END) AS BIGINT) AS unknown
FROM logins GROUP BY province
"""


def logins_by_terminal(logins: DataFrame) -> DataFrame:
    """Successful logins per normalised terminal (trimmed, lower-cased; nulls left out)."""
    term = norm_key(F.col("terminal"))
    return (
        logins.where((F.col("status") == 1) & F.col("terminal").isNotNull())
        .groupBy(term.alias("terminal"))
        .agg(F.count("*").alias("logins"))
    )


def save_and_read_back(spark: SparkSession, df: DataFrame, url: str, table: str,
                       driver: str | None = DERBY_DRIVER) -> DataFrame:
    """Replace ``table``'s content with ``df`` and return the table as stored."""
    write_jdbc(df, url, table, mode="overwrite", driver=driver)
    return scan_jdbc(spark, url, table, driver=driver).select(*df.columns)


def logins_by_terminal_job(spark, data_dir, url: str = LOCAL_DB):
    table = "TERMINALS_" + work_path(spark, "t").rsplit("-", 1)[-1].upper()
    return save_and_read_back(spark, logins_by_terminal(_logins(spark, data_dir)), url, table)


LOGINS_BY_TERMINAL_SQL = r"""
SELECT lower(regexp_replace(terminal, '^\s+|\s+$', '', 'g')) AS terminal, CAST(count(*) AS BIGINT) AS logins
FROM logins WHERE status = 1 AND terminal IS NOT NULL GROUP BY 1
"""


def top_login_regions(logins: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` provinces with most successful logins; ties by province ascending."""
    counts = logins.where(F.col("status") == 1).groupBy("province").agg(F.count("*").alias("logins"))
    return top_k(counts, [F.col("logins").desc(), F.col("province")], n).select("position", "province", "logins")


def top_login_regions_job(spark, data_dir, url: str = LOCAL_DB):
    table = "REGIONS_" + work_path(spark, "r").rsplit("-", 1)[-1].upper()
    return save_and_read_back(spark, top_login_regions(_logins(spark, data_dir)), url, table)


TOP_LOGIN_REGIONS_SQL = """
WITH c AS (SELECT province, count(*) AS logins FROM logins WHERE status = 1 GROUP BY province)
SELECT CAST(row_number() OVER (ORDER BY logins DESC, province) AS INTEGER) AS position, province,
       CAST(logins AS BIGINT) AS logins
FROM c ORDER BY logins DESC, province LIMIT 2
"""


def next_terminal(logins: DataFrame) -> DataFrame:
    """For every login (with a date), the terminal of the same phone's following login.

    Rows are ordered by login_date, terminal, province, status (nulls first).  The lead
    is computed minute by minute and stitched across minutes, so a phone with a large share
    of all logins is processed by many tasks.
    """
    rows = logins.where(F.col("login_date").isNotNull()).select("phone_num", "login_date", "terminal", "province",
                                                                "status")
    out = next_value_chunked(
        rows, ["phone_num"], F.substring("login_date", 1, 16),
        ["login_date", "terminal", "province", "status"], "terminal", "next_terminal",
    )
    return out.select("phone_num", "login_date", "terminal", "next_terminal")


def next_terminal_job(spark, data_dir):
    return next_terminal(_logins(spark, data_dir))


NEXT_TERMINAL_SQL = """
SELECT phone_num, login_date, terminal,
       lead(terminal) OVER (PARTITION BY phone_num ORDER BY login_date, terminal NULLS FIRST, province NULLS FIRST,
                            status NULLS FIRST) AS next_terminal
FROM logins WHERE login_date IS NOT NULL
"""


def login_retention(logins: DataFrame) -> DataFrame:
    """How many phones log in again a number of days after their first successful login.

    One row per first day and number of days with at least one such phone.  Rows are first
    reduced to one per phone and day, so a busy phone weighs no more than its days.
    """
    day = utc_date(sql_datetime(F.col("login_date"))).alias("day")
    days = logins.where(F.col("status") == 1).select("phone_num", day).where("day is not null").distinct()
    first = days.select("day", F.min("day").over(Window.partitionBy("phone_num")).alias("first_day"))
    counts = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("phones"))
    # All phones of a first day are there on that day, and never more of them later.
    cohorts = counts.withColumn("cohort", F.max("phones").over(Window.partitionBy("first_day")))
    return cohorts.withColumn("share", F.col("phones") / F.col("cohort"))


def login_retention_job(spark, data_dir):
    return login_retention(_logins(spark, data_dir))


LOGIN_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT phone_num, CAST(try_strptime(login_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM logins
           WHERE status = 1 AND regexp_full_match(login_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(login_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
f AS (SELECT phone_num, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY 1)
SELECT f.first_day, CAST(d.day - f.first_day AS INTEGER) AS days_later, count(*) AS phones, any_value(cohort) AS cohort,
       count(*) / any_value(cohort) AS share
FROM d JOIN f ON d.phone_num IS NOT DISTINCT FROM f.phone_num JOIN c ON c.first_day = f.first_day GROUP BY 1, 2
"""


# ---------------------------------------------------------------- phones across both logs
def phones_in_both(logins: DataFrame, station_log: DataFrame) -> DataFrame:
    """Distinct phones present in both logs (exact text)."""
    phones = logins.select(F.col("phone_num").alias("phone")).distinct()
    seen = station_log.select(F.col("phone").alias("__p")).distinct()
    return phones.join(seen, F.col("phone").eqNullSafe(F.col("__p")), "left_semi")


def phones_in_both_job(spark, data_dir):
    return phones_in_both(_logins(spark, data_dir), _stations_log(spark, data_dir))


PHONES_IN_BOTH_SQL = "SELECT phone_num AS phone FROM logins INTERSECT SELECT phone FROM station_log"


def login_only_phones(logins: DataFrame, station_log: DataFrame) -> DataFrame:
    """Login rows (repeats kept) whose phone never appears in the station log."""
    seen = station_log.select(F.col("phone").alias("__p")).distinct()
    return logins.join(seen, F.col("phone_num") == F.col("__p"), "left_anti").select(*LOGIN_COLUMNS)


def login_only_phones_job(spark, data_dir):
    return login_only_phones(_logins(spark, data_dir), _stations_log(spark, data_dir))


LOGIN_ONLY_PHONES_SQL = """
SELECT * FROM logins l WHERE NOT EXISTS (SELECT 1 FROM station_log s WHERE s.phone = l.phone_num)
"""


def phone_activity_cogroup(logins: DataFrame, station_log: DataFrame) -> DataFrame:
    """Every phone of either log with its distinct terminals and distinct stations."""
    left = logins.select(F.col("phone_num").alias("phone"), norm_key(F.col("terminal")).alias("terminal"))
    right = station_log.select("phone", "station_id")
    return cogroup(left, right, "phone", "terminal", "station_id", "terminals", "stations", distinct=True)


def phone_activity_cogroup_job(spark, data_dir):
    return phone_activity_cogroup(_logins(spark, data_dir), _stations_log(spark, data_dir))


PHONE_ACTIVITY_COGROUP_SQL = r"""
WITH l AS (SELECT phone_num AS phone,
                  list_sort(list(DISTINCT lower(regexp_replace(terminal, '^\s+|\s+$', '', 'g')))
                            FILTER (WHERE terminal IS NOT NULL)) AS t
           FROM logins GROUP BY 1),
s AS (SELECT phone, list_sort(list(DISTINCT station_id)) AS st FROM station_log GROUP BY 1)
SELECT coalesce(l.phone, s.phone) AS phone, coalesce(t, CAST([] AS VARCHAR[])) AS terminals,
       coalesce(st, CAST([] AS VARCHAR[])) AS stations
FROM l FULL JOIN s ON l.phone = s.phone
"""


# ---------------------------------------------------------------- station visits
def _valid_station_events(station_log: DataFrame) -> DataFrame:
    t = compact_time(F.col("time").cast("string"))
    return station_log.withColumn("__t", t).withColumn(
        "__ok", F.col("status").isin("1", "0") & F.col("__t").isNotNull()
    )


def _minute() -> Column:
    """``time`` without its seconds."""
    return (F.col("time") / 100).cast("long")


def station_rejects(station_log: DataFrame) -> DataFrame:
    """Rows with a status other than '1'/'0' or an invalid time, with the reason."""
    v = _valid_station_events(station_log)
    reason = F.when(~F.coalesce(F.col("status").isin("1", "0"), F.lit(False)), F.lit("bad_status")).otherwise(
        F.lit("bad_time")
    )
    return v.where(~F.coalesce(F.col("__ok"), F.lit(False))).select(*station_log.columns, reason.alias("reason"))


def paired_station_events(station_log: DataFrame) -> DataFrame:
    """Valid events with the next one of their phone and station in ``__n``; ``__visit`` marks visits.

    Per (phone, station) events are ordered by time, enters before exits at equal
    times; identical rows count once.  An enter directly followed by an exit is a
    visit (stays crossing midnight count whole).  The ordering work runs per (phone,
    station, minute): identical rows are adjacent there and dropped, each event finds its
    successor inside the minute, and the last event of a minute takes the first event of the
    next one with events, so a phone/station pair with a large share of all rows is
    spread over many tasks.
    """
    ev = _valid_station_events(station_log).where("__ok").select(
        "phone", "station_id", "time", "status",
        F.unix_seconds("__t").alias("secs"),
        _minute().alias("__minute"),
        F.when(F.col("status") == "1", F.lit(0)).otherwise(F.lit(1)).alias("__exit_last"),
    )
    w = Window.partitionBy("phone", "station_id", "__minute").orderBy("time", "__exit_last")
    dup = (F.lag("time").over(w) == F.col("time")) & (F.lag("status").over(w) == F.col("status"))
    unique = ev.withColumn("__dup", F.coalesce(dup, F.lit(False))).where(~F.col("__dup")).withColumn(
        "__ev", F.struct("status", "secs")
    )
    paired = next_value_chunked(unique, ["phone", "station_id"], F.col("__minute"), ["time", "__exit_last"],
                                "__ev", "__n")
    return paired.withColumn(
        "__visit", (F.col("status") == "1") & F.coalesce(F.col("__n")["status"] == "0", F.lit(False))
    )


def dwell_time(station_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Seconds each phone spent at each station, with visits, unpaired events and coordinates."""
    per = paired_station_events(station_log).groupBy("phone", "station_id").agg(
        F.coalesce(F.sum(F.when(F.col("__visit"), F.col("__n")["secs"] - F.col("secs"))), F.lit(0))
        .cast("long").alias("dwell_seconds"),
        F.count_if("__visit").alias("visits"),
        F.count("*").alias("__events"),
    )
    coords = stations.select(F.col("station_id").alias("__sid"), "x", "y")
    return per.join(coords, F.col("station_id") == F.col("__sid"), "left").select(
        "phone", "station_id", "dwell_seconds", "visits",
        (F.col("__events") - 2 * F.col("visits")).alias("unpaired"), "x", "y",
    )


def dwell_time_job(spark, data_dir):
    return dwell_time(_stations_log(spark, data_dir), load_table(spark, data_dir, "stations"))


DWELL_TIME_SQL = """
WITH v AS (
  SELECT DISTINCT phone, time, station_id, status FROM station_log
  WHERE status IN ('1', '0') AND regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')
    AND try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL),
o AS (
  SELECT *, epoch(strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S')) AS secs,
         lead(status) OVER w AS nstatus, lead(epoch(strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S'))) OVER w AS nsecs
  FROM v WINDOW w AS (PARTITION BY phone, station_id ORDER BY time, status DESC)),
a AS (
  SELECT phone, station_id, count(*) AS n, count(*) FILTER (WHERE status = '1' AND nstatus = '0') AS visits,
         coalesce(sum(nsecs - secs) FILTER (WHERE status = '1' AND nstatus = '0'), 0) AS dwell
  FROM o GROUP BY ALL)
SELECT a.phone, a.station_id, CAST(dwell AS BIGINT) AS dwell_seconds, CAST(visits AS BIGINT) AS visits,
       CAST(n - 2 * visits AS BIGINT) AS unpaired, s.x, s.y
FROM a LEFT JOIN stations s ON a.station_id = s.station_id
"""


def station_moves(station_log: DataFrame) -> DataFrame:
    """How often phones went from one station to another, for every pair in which that happened.

    Compares each phone's entries with the next one in order of time and station; identical
    rows count once, and entering the same station again is no move.
    """
    enters = _valid_station_events(station_log).where("__ok and status = '1'").select("phone", "time", "station_id").distinct()
    following = next_value_chunked(enters, ["phone"], _minute(), ["time", "station_id"], "station_id", "to_station")
    moved = following.where("station_id <> to_station").withColumnRenamed("station_id", "from_station")
    return moved.groupBy("from_station", "to_station").agg(
        F.count("*").alias("moves"), F.count_distinct("phone").alias("phones")
    )


def station_moves_job(spark, data_dir):
    return station_moves(_stations_log(spark, data_dir))


STATION_MOVES_SQL = """
WITH e AS (SELECT DISTINCT phone, time, station_id FROM station_log
           WHERE status = '1' AND regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')
             AND try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL),
n AS (SELECT *, lead(station_id) OVER (PARTITION BY phone ORDER BY time, station_id NULLS FIRST) AS to_station FROM e)
SELECT station_id AS from_station, to_station, count(*) AS moves, count(DISTINCT phone) AS phones
FROM n WHERE station_id <> to_station GROUP BY 1, 2
"""


def export_sorted(station_log: DataFrame, path: str, least_files: int = 4) -> None:
    """Write the log in order of phone, time, station and status.

    Each file holds one stretch of that order, in order, so one phone's history lies in one
    file or a few neighbouring ones.  There are as many files as the log is read in parts, and
    ``least_files`` if it has so many rows.
    """
    order = ["phone", "time", "station_id", "status"]
    files = max(least_files, station_log.rdd.getNumPartitions())
    station_log.select(*order).repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """A sorted export with ``file_no``, the place of each row's file in the order."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file_name"))
    part = F.regexp_extract("file_name", r"part-(\d+)", 1).cast("int")  # counted in the order of the rows
    files = rows.select("file_name").distinct()
    numbers = files.withColumn("file_no", F.row_number().over(Window.orderBy(part, "file_name")) - 1)
    return rows.join(numbers, "file_name").select("file_no", "phone", "time", "station_id", "status")


def station_log_sorted_export_job(spark, data_dir):
    path = work_path(spark, "station_log_sorted")
    export_sorted(_stations_log(spark, data_dir), path)
    return read_sorted(spark, path)


# ---------------------------------------------------------------- latest station per phone
def latest_station(station_log: DataFrame) -> DataFrame:
    """Per phone, the row with the greatest (time, status, station_id)."""
    v = _valid_station_events(station_log).where(F.col("status").isNotNull() & F.col("__t").isNotNull())
    best = v.groupBy("phone").agg(F.max(F.struct("time", "status", "station_id")).alias("__m"))
    return best.select("phone", F.col("__m.station_id").alias("station_id"), F.col("__m.time").alias("time"),
                       F.col("__m.status").alias("status"))


def merge_latest_station(spark: SparkSession, batch: DataFrame, table: str, base_path: str) -> DataFrame:
    """Upsert the batch's latest rows into ``table``, keeping per phone the newer row.

    The merge takes the maximum of stored and incoming rows by (time, status,
    station_id), so merging an older batch later, or the same batch twice, changes
    nothing.  Each merge writes a new version folder and then re-points the table.
    """
    incoming = latest_station(batch)
    if spark.catalog.tableExists(table):
        current = spark.table(table).select("phone", "station_id", "time", "status")
        newest = F.max(F.struct("time", "status", "station_id")).alias("__m")
        incoming = current.unionByName(incoming).groupBy("phone").agg(newest).select(
            "phone", F.col("__m.station_id").alias("station_id"), F.col("__m.time").alias("time"),
            F.col("__m.status").alias("status"),
        )
    point_table_at(spark, incoming, table, base_path)
    return spark.table(table)


def phone_last_station_job(spark, data_dir):
    base = work_path(spark, "phone_last_station")
    table = "phone_last_station_" + base.rsplit("-", 1)[-1]
    return merge_latest_station(spark, _stations_log(spark, data_dir), table, base)


PHONE_LAST_STATION_SQL = """
SELECT phone, station_id, time, status FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY time DESC, status DESC, station_id DESC) AS rn
  FROM station_log
  WHERE status IS NOT NULL AND regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')
    AND try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL)
WHERE rn = 1
"""


def station_rejects_job(spark, data_dir):
    return station_rejects(_stations_log(spark, data_dir))


STATION_REJECTS_SQL = """
SELECT phone, time, station_id, status,
       CASE WHEN status IS NULL OR status NOT IN ('1', '0') THEN 'bad_status' ELSE 'bad_time' END AS reason
FROM station_log
WHERE status IS NULL OR status NOT IN ('1', '0') OR NOT regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')
   OR try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') IS NULL
"""
