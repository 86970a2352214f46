"""Web-log parsing: IPv4 addresses, URL hosts and pipe-separated access lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import rtrim_ws
from quarry.functions.times import compact_time

IPV4_SHAPE = "^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\z"


def ipv4_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a valid dotted address, else null.

    Valid means four dot-separated parts of 1-3 ASCII digits, each at most 255.
    """
    shaped = ip.rlike(IPV4_SHAPE)
    parts = F.split(ip, "\\.")
    octets = [F.get(parts, i).cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(shaped, F.when(in_range, number))


def url_host(url: Column) -> Column:
    """Lower-cased host: text after ``://`` up to ``/ ? # :``; null when missing or empty."""
    host = F.regexp_extract(url, "://([^/?#:]*)", 1)
    return F.when(host != "", F.lower(host))


def pipe_fields(line: Column) -> Column:
    """All ``|``-separated fields of a line, trailing empty fields kept."""
    return F.split(line, "\\|", -1)


ACCESS_COLUMNS = ["request_time", "ip", "ip_num", "url", "host", "status", "bytes", "agent"]


def classify_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed request columns and ``reject_reason`` (null for a parsed line).

    A line parses when, without trailing white space, it has exactly 6 ``|`` fields:
    time (14 digits, valid UTC time), valid IPv4, url, 3-digit status, bytes (digits or
    ``-``) and agent (null when ``-`` or empty).  Trailing white space can only touch the
    last field, so the line is split as is and only that field is trimmed.

    The work is staged in projections (split once, then the IPv4 parts once, then the
    typed values) because conditional expressions are not shared by Spark's
    common-subexpression elimination; each stage is referenced several times by the
    next, so the optimizer keeps the stages apart and evaluates each piece once per row.
    Consumers should aggregate on ``reject_reason IS NULL`` rather than filter early,
    since a filter would be pushed below the stages.
    """
    line = F.col(line_col)
    s1 = lines.select("*", pipe_fields(line).alias("__f"))
    f = F.col("__f")
    s2 = s1.select(
        "*",
        F.size(f).alias("__n"),
        F.get(f, 0).alias("__t"),
        F.get(f, 1).alias("ip"),
        F.get(f, 2).alias("url"),
        F.get(f, 3).alias("__status"),
        F.get(f, 4).alias("__bytes"),
        rtrim_ws(F.get(f, 5)).alias("__agent"),
        F.split(F.get(f, 1), "\\.").alias("__oct"),
    )
    octets = [F.get(F.col("__oct"), i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    st, nb = F.col("__status"), F.col("__bytes")
    s3 = s2.select(
        "*",
        compact_time(F.col("__t")).alias("request_time"),
        F.when(F.col("ip").rlike(IPV4_SHAPE) & in_range, number).alias("ip_num"),
        url_host(F.col("url")).alias("host"),
        F.when(st.rlike("^[0-9]{3}\\z"), st.cast("int")).alias("status"),
        F.when(nb.rlike("^[0-9]+\\z"), nb.try_cast("bigint")).alias("bytes"),
        F.when(F.col("__agent").isin("-", ""), F.lit(None)).otherwise(F.col("__agent")).alias("agent"),
        (nb.rlike("^[0-9]+\\z") | (nb == "-")).alias("__bytes_ok"),
    )
    reason = (
        F.when(line.isNull() | (rtrim_ws(line) == ""), F.lit("empty"))
        .when(F.col("__n") != 6, F.lit("field_count"))
        .when(F.col("request_time").isNull(), F.lit("bad_time"))
        .when(F.col("ip_num").isNull(), F.lit("bad_ip"))
        .when(F.col("status").isNull(), F.lit("bad_status"))
        .when(~F.coalesce(F.col("__bytes_ok"), F.lit(False)), F.lit("bad_bytes"))
    )
    out = s3.select("*", reason.alias("reject_reason"))
    return out.drop("__f", "__n", "__t", "__status", "__bytes", "__agent", "__oct", "__bytes_ok")


def parsed_requests(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()).select(*ACCESS_COLUMNS)


def rejected_lines(classified: DataFrame, line_col: str = "line") -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(line_col, "reject_reason")
