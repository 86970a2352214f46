"""Web access-log jobs (``access_log.line``: ``time|ip|url|status|bytes|agent``).

Lines are parsed with built-in string expressions only.  The address-range lookup is a
binned equi-join against the (small, checked) range table, so the log side is never
shuffled for it; one address can hold a large share of lines, which a broadcast join
does not mind.  Counts use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weblog import (
    ACCESS_COLUMNS,
    classify_access_lines,
    ipv4_number,
    parsed_requests,
    pipe_fields,
    rejected_lines,
    url_host,
)
from quarry.operators.joins import find_overlaps, range_join
from quarry.operators.layout import write_routed
from quarry.operators.ordering import top_k
from quarry.session import work_path
from quarry.sources.tables import load_table

# DuckDB statement of the parsing rules, shared by the SQL statements below.
PARSED_ACCESS_CTE = r"""
access_fields AS (
  SELECT string_split(regexp_replace(line, '\s+$', ''), '|') AS f FROM access_log),
access_parts AS (
  SELECT f, len(f) AS n, f[1] AS t, f[2] AS ip, f[3] AS url, f[4] AS status, f[5] AS bytes, f[6] AS agent,
         regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS ip_shape
  FROM access_fields),
parsed_access AS (
  SELECT try_strptime(t, '%Y%m%d%H%M%S') AS request_time, ip,
         TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
           + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) AS ip_num,
         url, nullif(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '') AS host,
         CAST(status AS INTEGER) AS status,
         CASE WHEN bytes = '-' THEN NULL ELSE TRY_CAST(bytes AS BIGINT) END AS bytes,
         CASE WHEN agent IN ('-', '') THEN NULL ELSE agent END AS agent
  FROM access_parts
  WHERE n = 6 AND regexp_full_match(t, '[0-9]{14}') AND try_strptime(t, '%Y%m%d%H%M%S') IS NOT NULL
    AND ip_shape AND list_bool_and([TRY_CAST(x AS INTEGER) <= 255 FOR x IN string_split(ip, '.')])
    AND regexp_full_match(status, '[0-9]{3}') AND regexp_full_match(bytes, '[0-9]+|-'))
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_log", spread_narrow=True)


# ---------------------------------------------------------------- parse / ingest
def ingest_access_log(lines: DataFrame, location: str, mode: str = "errorifexists") -> dict:
    """Parse lines in one pass, writing parsed rows and rejects side by side.

    Rows go to ``<location>/outcome=parsed`` (typed request columns) or
    ``<location>/outcome=rejected`` (raw line and reason) in a single write job, so the
    input is scanned once.  Counts of lines read, parsed and rejected are observed
    during that write.
    """
    classified = classify_access_lines(lines)
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    obs = Observation("access_ingest")
    out = classified.select(
        *ACCESS_COLUMNS, "line", "reject_reason", outcome.alias("outcome")
    ).observe(
        obs,
        F.count("*").alias("read"),
        F.count_if(F.col("reject_reason").isNull()).alias("parsed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    out.write.mode(mode).partitionBy("outcome").parquet(location)
    return dict(obs.get)


def _written(spark: SparkSession, location: str, outcome: str) -> DataFrame:
    """The rows of one outcome; with the schema declared, an outcome without rows is just empty."""
    schema = classify_access_lines(spark.createDataFrame([], "line string")).schema.add("outcome", "string")
    return spark.read.schema(schema).parquet(location).where(F.col("outcome") == outcome)


def read_parsed(spark: SparkSession, location: str) -> DataFrame:
    return _written(spark, location, "parsed").select(*ACCESS_COLUMNS)


def read_rejected(spark: SparkSession, location: str) -> DataFrame:
    return _written(spark, location, "rejected").select("line", "reject_reason")


def register_access_tables(spark: SparkSession, location: str, parsed_table: str, quarantine_table: str) -> None:
    """Expose the two outputs of :func:`ingest_access_log` as catalog tables."""
    for name, sub, df in (
        (parsed_table, "parsed", read_parsed(spark, location)),
        (quarantine_table, "rejected", read_rejected(spark, location)),
    ):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}/outcome={sub}'")


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = work_path(spark, "access_ingest")
    suffix = location.rsplit("-", 1)[-1]
    ingest_access_log(_lines(spark, data_dir), location)
    register_access_tables(spark, location, f"access_requests_{suffix}", f"access_quarantine_{suffix}")
    return spark.table(f"access_requests_{suffix}")


PARSE_ACCESS_LOG_SQL = "WITH " + PARSED_ACCESS_CTE + """
SELECT request_time, ip, ip_num, url, host, status, bytes, agent FROM parsed_access
"""


# ---------------------------------------------------------------- address ranges
def check_disjoint(ranges: DataFrame, lo: str = "start_num", hi: str = "end_num") -> None:
    """Raise when two ranges share an address (checked per bin, in parallel)."""
    keyed = ranges.select(F.xxhash64(lo, hi, "start_ip").alias("__rid"), lo, hi)
    bad = find_overlaps(keyed, "__rid", lo, hi).limit(1).count()
    dup = keyed.groupBy(lo, hi).count().where("count > 1").limit(1).count()
    if bad or dup:
        raise ValueError("ip_ranges contains overlapping ranges")


def ip_to_region(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each line with a valid field-1 address matched to every range containing it.

    A line matching no range gives one row with null province and city.
    """
    f = pipe_fields(F.col("line"))
    ip = F.get(f, 1)
    points = lines.select(ip.alias("ip"), ipv4_number(ip).alias("ip_num")).where(F.col("ip_num").isNotNull())
    looked_up = range_join(points, "ip_num", ranges.select("start_num", "end_num", "province", "city"),
                           "start_num", "end_num", how="left")
    return looked_up.select("ip", "ip_num", "province", "city")


def ip_to_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_to_region(_lines(spark, data_dir), load_table(spark, data_dir, "ip_ranges"))


IP_TO_REGION_SQL = r"""
WITH l AS (SELECT string_split(line, '|')[2] AS ip FROM access_log),
v AS (SELECT ip, TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
           + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) AS ip_num
      FROM l WHERE regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
        AND list_bool_and([TRY_CAST(x AS INTEGER) <= 255 FOR x IN string_split(ip, '.')]))
SELECT v.ip, v.ip_num, r.province, r.city FROM v LEFT JOIN ip_ranges r ON v.ip_num BETWEEN r.start_num AND r.end_num
"""


def visits_by_ip_region(lines: DataFrame, ranges: DataFrame, check: bool = True) -> DataFrame:
    """Lines (with at least two fields) per province of their address; null when unplaced."""
    if check:
        check_disjoint(ranges)
    f = pipe_fields(F.col("line"))
    points = lines.where(F.size(f) >= 2).select(ipv4_number(F.get(f, 1)).alias("ip_num"))
    placed = range_join(points, "ip_num", ranges.select("start_num", "end_num", "province"),
                        "start_num", "end_num", how="left")
    return placed.groupBy("province").agg(F.count("*").alias("requests"))


def visits_by_ip_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_ip_region(_lines(spark, data_dir), load_table(spark, data_dir, "ip_ranges"))


VISITS_BY_IP_REGION_SQL = r"""
WITH l AS (SELECT string_split(line, '|') AS f FROM access_log),
v AS (SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND list_bool_and([TRY_CAST(x AS INTEGER) <= 255 FOR x IN string_split(f[2], '.')])
              THEN TRY_CAST(string_split(f[2], '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(f[2], '.')[2] AS BIGINT) * 65536
                 + TRY_CAST(string_split(f[2], '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(f[2], '.')[4] AS BIGINT) END AS ip_num
      FROM l WHERE len(f) >= 2)
SELECT r.province, CAST(count(*) AS BIGINT) AS requests
FROM v LEFT JOIN ip_ranges r ON v.ip_num BETWEEN r.start_num AND r.end_num GROUP BY r.province
"""


# ---------------------------------------------------------------- hosts and urls
def lines_with_host(lines: DataFrame) -> DataFrame:
    f = pipe_fields(F.col("line"))
    return lines.where(F.size(f) >= 3).select("line", url_host(F.get(f, 2)).alias("host")).where(
        F.col("host").isNotNull()
    )


def visits_by_host(lines: DataFrame) -> DataFrame:
    """Lines per lower-cased URL host (lines without a host are left out)."""
    return lines_with_host(lines).groupBy("host").agg(F.count("*").alias("requests"))


def write_lines_by_host(lines: DataFrame, path: str) -> None:
    """Write the counted lines as text, one ``host=<host>/`` folder per host."""
    write_routed(lines_with_host(lines), "host", path, fmt="text")


def visits_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    write_lines_by_host(lines, work_path(spark, "lines_by_host"))
    return visits_by_host(lines)


VISITS_BY_HOST_SQL = r"""
SELECT host, CAST(count(*) AS BIGINT) AS requests FROM (
  SELECT nullif(lower(regexp_extract(string_split(line, '|')[3], '://([^/?#:]*)', 1)), '') AS host
  FROM access_log WHERE len(string_split(line, '|')) >= 3)
WHERE host IS NOT NULL GROUP BY host
"""


def top_urls(lines: DataFrame, n: int = 3, by_count: bool = True) -> DataFrame:
    """The ``n`` most requested URLs (field 2, exact text); ties by URL ascending.

    ``by_count=False`` orders by URL alone, as a plain alphabetical listing.
    """
    f = pipe_fields(F.col("line"))
    urls = lines.where((F.size(f) >= 3) & (F.get(f, 2) != "")).select(F.get(f, 2).alias("url"))
    hits = urls.groupBy("url").agg(F.count("*").alias("hits"))
    order = [F.col("hits").desc(), F.col("url")] if by_count else [F.col("url")]
    return top_k(hits, order, n).select("position", "url", "hits")


def top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls(_lines(spark, data_dir))


TOP_URLS_SQL = r"""
WITH u AS (SELECT string_split(line, '|')[3] AS url FROM access_log
           WHERE len(string_split(line, '|')) >= 3 AND string_split(line, '|')[3] <> ''),
h AS (SELECT url, count(*) AS hits FROM u GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS position, url, CAST(hits AS BIGINT) AS hits
FROM h ORDER BY hits DESC, url LIMIT 3
"""


# ---------------------------------------------------------------- status classes
def status_by_host(lines: DataFrame) -> DataFrame:
    """Per host, parsed lines by status class; a class with no line is null, not 0.

    Rows are aggregated with the parse outcome as a condition (no early filter), and
    hosts seen only on rejected lines are dropped after the aggregation.
    """
    c = classify_access_lines(lines)
    ok = F.col("reject_reason").isNull()

    def klass(lo):
        return F.sum(F.when(ok & F.col("status").between(lo, lo + 99), F.lit(1)))

    return c.groupBy("host").agg(
        klass(200).alias("ok_2xx"), klass(300).alias("redirect_3xx"),
        klass(400).alias("client_4xx"), klass(500).alias("server_5xx"), F.count_if(ok).alias("__parsed"),
    ).where(F.col("__parsed") > 0).drop("__parsed")


def status_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_by_host(_lines(spark, data_dir))


STATUS_BY_HOST_SQL = "WITH " + PARSED_ACCESS_CTE + """
SELECT host,
  CAST(sum(CASE WHEN status BETWEEN 200 AND 299 THEN 1 END) AS BIGINT) AS ok_2xx,
  CAST(sum(CASE WHEN status BETWEEN 300 AND 399 THEN 1 END) AS BIGINT) AS redirect_3xx,
  CAST(sum(CASE WHEN status BETWEEN 400 AND 499 THEN 1 END) AS BIGINT) AS client_4xx,
  CAST(sum(CASE WHEN status BETWEEN 500 AND 599 THEN 1 END) AS BIGINT) AS server_5xx
FROM parsed_access GROUP BY host
"""


def server_error_share(lines: DataFrame) -> DataFrame:
    """Parsed lines, those with status 500-599, and their share (null when none parsed)."""
    c = classify_access_lines(lines)
    ok = F.col("reject_reason").isNull()
    return c.agg(
        F.count_if(ok).alias("parsed"), F.count_if(ok & F.col("status").between(500, 599)).alias("errors")
    ).withColumn("share", F.try_divide(F.col("errors").cast("double"), F.col("parsed")))


def server_error_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_error_share(_lines(spark, data_dir))


SERVER_ERROR_SHARE_SQL = "WITH " + PARSED_ACCESS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS parsed, CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS DOUBLE) / nullif(count(*), 0) AS share
FROM parsed_access
"""


def host_bytes_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of response bytes per host.

    ``percentile_approx`` keeps a fixed-size sketch per host (rank error at most
    ``n / accuracy``) that merges map-side, so a hot host needs no more memory.
    """
    c = classify_access_lines(lines)
    b = F.when(F.col("reject_reason").isNull(), F.col("bytes"))
    q = F.percentile_approx(b, [0.5, 0.95], accuracy)
    return (
        c.groupBy("host").agg(F.count(b).alias("n"), q.alias("q"))
        .where(F.col("host").isNotNull() & (F.col("n") > 0))
        .select("host", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def host_bytes_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_bytes_quantiles(_lines(spark, data_dir))


def access_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the access-log parser rejects, each with the first rule it fails."""
    return rejected_lines(classify_access_lines(_lines(spark, data_dir)))


ACCESS_REJECTS_SQL = r"""
WITH p AS (
  SELECT line, string_split(regexp_replace(line, '\s+$', ''), '|') AS f FROM access_log),
q AS (
  SELECT line, f, len(f) AS n,
         regexp_full_match(f[1], '[0-9]{14}') AND try_strptime(f[1], '%Y%m%d%H%M%S') IS NOT NULL AS time_ok,
         regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
           AND list_bool_and([TRY_CAST(x AS INTEGER) <= 255 FOR x IN string_split(f[2], '.')]) AS ip_ok,
         regexp_full_match(f[4], '[0-9]{3}') AS status_ok, regexp_full_match(f[5], '[0-9]+|-') AS bytes_ok
  FROM p)
SELECT line, CASE WHEN regexp_replace(line, '\s+$', '') = '' THEN 'empty' WHEN n <> 6 THEN 'field_count'
                  WHEN NOT time_ok THEN 'bad_time' WHEN NOT ip_ok THEN 'bad_ip' WHEN NOT status_ok THEN 'bad_status'
                  ELSE 'bad_bytes' END AS reject_reason
FROM q WHERE regexp_replace(line, '\s+$', '') = '' OR n <> 6 OR NOT (time_ok AND ip_ok AND status_ok AND bytes_ok)
"""


def web_sessions(requests: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Visits per address; one ends where the next request comes over ``idle_seconds`` later.

    Where visits begin is worked out on the distinct seconds of each address, so a busy
    address costs no more than the time that the log covers.
    """
    seconds = requests.select("ip_num", "request_time").distinct()
    by_time = Window.partitionBy("ip_num").orderBy("request_time")
    idle = F.unix_seconds("request_time") - F.lag(F.unix_seconds("request_time")).over(by_time)
    opened = seconds.withColumn("opens", F.when(F.coalesce(idle > idle_seconds, F.lit(True)), F.col("request_time")))
    starts = opened.select("ip_num", "request_time", F.last("opens", ignorenulls=True).over(by_time).alias("session_start"))
    return requests.join(starts, ["ip_num", "request_time"]).groupBy("ip_num", "session_start").agg(
        F.max("request_time").alias("session_end"),
        F.count("*").alias("requests"),
        F.count_distinct("url").alias("pages"),
        F.min(F.struct("request_time", "url"))["url"].alias("entry_url"),
        F.sum("bytes").alias("bytes"),
    )


def web_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_sessions(parsed_requests(classify_access_lines(_lines(spark, data_dir))))


WEB_SESSIONS_SQL = "WITH " + PARSED_ACCESS_CTE + """,
gaps AS (
  SELECT *, coalesce(epoch(request_time) - lag(epoch(request_time)) OVER w > 1800, true) AS opens
  FROM parsed_access WINDOW w AS (PARTITION BY ip_num ORDER BY request_time)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY ip_num ORDER BY request_time RANGE UNBOUNDED PRECEDING) AS n FROM gaps)
SELECT ip_num, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
       count(DISTINCT url) AS pages, min(struct_pack(t := request_time, u := url)).u AS entry_url,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY ip_num, n
"""
