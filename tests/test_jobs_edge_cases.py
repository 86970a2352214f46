"""Domain jobs on small made-up rows that exercise the awkward cases."""

import datetime as dt
import json
import math
import os
import uuid

import pytest

from quarry.functions.camera import classify_camera_messages
from quarry.functions.weblog import classify_access_lines
from quarry.plans import  telecom, weblogs
from quarry.sources.tables import load_table


def test_dwell_time_pairs_enters_with_following_exits(spark):
    rows = [
        # unpaired enter, then a proper visit
        ("p1", 20240301080000, "S1", "1"), ("p1", 20240301090000, "S1", "1"), ("p1", 20240301091000, "S1", "0"),
        # stay across midnight, with a duplicated row and an exit at the same second as the enter
        ("p1", 20240301235950, "S2", "1"), ("p1", 20240301235950, "S2", "1"), ("p1", 20240302000010, "S2", "0"),
        ("p2", 20240301100000, "S3", "0"), ("p2", 20240301100000, "S3", "1"),
        # invalid rows are reported, not counted
        ("p3", 20240231000000, "S1", "1"), ("p3", 20240301000000, "S1", None), ("p3", 20240301000000, "S1", "2"),
    ]
    log = spark.createDataFrame(rows, "phone string, time long, station_id string, status string")
    stations = spark.createDataFrame([("S1", 1.0, 2.0), ("S2", None, 3.0)], "station_id string, x double, y double")
    got = {(r["phone"], r["station_id"]): (r["dwell_seconds"], r["visits"], r["unpaired"], r["x"], r["y"])
           for r in telecom.dwell_time(log, stations).collect()}
    assert got == {
        ("p1", "S1"): (600, 1, 1, 1.0, 2.0),
        ("p1", "S2"): (20, 1, 0, None, 3.0),
        ("p2", "S3"): (0, 1, 0, None, None),
    }
    assert telecom.station_rejects(log).count() == 3


def test_latest_station_merge_is_order_insensitive_and_idempotent(spark, tmp_out):
    newer = spark.createDataFrame([("p", 20240302000000, "B", "1"), ("q", 20240301000000, "C", "0")],
                                  "phone string, time long, station_id string, status string")
    older = spark.createDataFrame([("p", 20240301000000, "A", "1"), ("p", 20240302000000, "A", "1")],
                                  "phone string, time long, station_id string, status string")
    table = f"last_{uuid.uuid4().hex[:8]}"
    base = os.path.join(tmp_out, table)
    telecom.merge_latest_station(spark, newer, table, base)
    telecom.merge_latest_station(spark, older, table, base)
    out = telecom.merge_latest_station(spark, older, table, base)
    assert sorted(tuple(r) for r in out.collect()) == [("p", "B", 20240302000000, "1"), ("q", "C", 20240301000000, "0")]


def test_access_line_classification(spark):
    # made-up log lines covering each rejection reason
    lines = [
        "20240301000826|3.26.135.33|http://A.Example:8080/x?q=1|500|106248|agent  ",
        "20240301000826|3.26.135.33|https://b.example|200|-|-",
        "20240301000826|3.26.135.33|/relative|200|5|",
        "20240301000826|256.1.1.1|http://c.example/|200|5|a",
        "20240230000826|1.1.1.1|http://c.example/|200|5|a",
        "20240301000826|1.1.1.1|http://c.example/|2000|5|a",
        "20240301000826|1.1.1.1|http://c.example/|200|5k|a",
        "20240301000826|1.1.1.1",
        "   ",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r["host"], r["bytes"], r["agent"], r["reject_reason"], r["ip_num"]) for r in
           classify_access_lines(df).collect()]
    assert got[0] == ("a.example", 106248, "agent", None, 3 * 2 ** 24 + 26 * 2 ** 16 + 135 * 256 + 33)
    assert got[1][:4] == ("b.example", None, None, None)
    assert got[2][:4] == (None, 5, None, None)
    assert [g[3] for g in got[3:]] == ["bad_ip", "bad_time", "bad_status", "bad_bytes", "field_count", "empty"]


def test_visits_by_ip_region_rejects_overlapping_ranges(spark):
    lines = spark.createDataFrame([("t|1.0.0.5|u",)], "line string")
    ranges = spark.createDataFrame([(0, 100, "A", "a", "0.0.0.0"), (50, 200, "B", "b", "0.0.0.50")],
                                   "start_num long, end_num long, province string, city string, start_ip string")
    with pytest.raises(ValueError):
        weblogs.visits_by_ip_region(lines, ranges).collect()
    both = weblogs.ip_to_region(spark.createDataFrame([("t|0.0.0.60|u",), ("t|9.9.9.9|u",)], "line string"), ranges)
    assert sorted((r["ip"], r["province"]) for r in both.collect()) == [("0.0.0.60", "A"), ("0.0.0.60", "B"),
                                                                        ("9.9.9.9", None)]


def test_camera_messages_malformed_and_partial(spark):
    # made-up broker messages
    values = [
        b'{"devices":{"cameras":{"device_id":"c1","last_event":{"has_person":true,"start_time":"2024-03-01T00:00:24.000Z"}}}}',
        b'{"devices":{"cameras":{"device_id":"c2","last_event":null}}}',
        b'{"devices":{"cameras":{"device_id":"c3","last_event":{"has_person":true,"start_time":"yesterday"}',
        b"not json",
        b"[1,2]",
    ]
    df = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = [(r["device_id"], r["has_person"], r["start_time"] is not None, r["malformed"]) for r in
           classify_camera_messages(df).orderBy("offset").collect()]
    assert got[:2] == [("c1", True, True, False), ("c2", None, False, False)]
    assert [g[3] for g in got[2:]] == [True, True, True]


def test_host_quantiles_within_rank_tolerance(spark, small_dir):
    lines = load_table(spark, small_dir, "access_log")
    c = classify_access_lines(lines).where("reject_reason IS NULL AND bytes IS NOT NULL AND host IS NOT NULL")
    values = {}
    for r in c.select("host", "bytes").collect():
        values.setdefault(r["host"], []).append(r["bytes"])
    for r in weblogs.host_bytes_quantiles(lines).collect():
        v = sorted(values[r["host"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_login_ingest_single_pass_and_rerun(spark, tmp_out):
    # made-up login records: two days, one unusable date, terminals needing normalisation
    rows = [("139", "2024-03-01 08:00:00", " IOS ", "A", 1), ("139", "2024-03-02 09:00:00", "Android", "A", 0),
            ("150", "2024-03-02 9:00:00", "pc", "B", None)]
    src = os.path.join(tmp_out, "logins_src")
    spark.createDataFrame(rows, telecom.LOGINS_SCHEMA).write.parquet(src)
    name = f"logins_{uuid.uuid4().hex[:8]}"
    base = os.path.join(tmp_out, name)
    assert telecom.ingest_logins(spark, src, name, name + "_q", base, "first") == {"read": 3, "written": 2, "quarantined": 1}
    again = os.path.join(tmp_out, "logins_again")
    spark.createDataFrame(rows[:1], telecom.LOGINS_SCHEMA).write.parquet(again)
    assert telecom.ingest_logins(spark, again, name, name + "_q", base, "second") == {"read": 1, "written": 1, "quarantined": 0}
    got = sorted((str(r["login_day"]), r["terminal"]) for r in spark.table(name).collect())
    assert got == [("2024-03-01", "ios"), ("2024-03-02", "android")]
    assert [r["load"] for r in spark.table(name + "_q").collect()] == ["first"]


@pytest.mark.parametrize("line, parsed", [("20240301000000|1.2.3.4|http://a.example/|200|5|-", 1), ("", 0)])
def test_access_log_with_one_outcome_only(spark, tmp_out, line, parsed):
    location = os.path.join(tmp_out, "log")
    weblogs.ingest_access_log(spark.createDataFrame([(line,)], "line string"), location)
    names = [f"t_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    weblogs.register_access_tables(spark, location, *names)
    assert [spark.table(n).count() for n in names] == [parsed, 1 - parsed]
    assert weblogs.read_parsed(spark, location).count() == parsed


def test_only_one_whole_json_object_is_a_message(spark):
    from quarry.functions.camera import classify_camera_messages

    # made-up message values: the first three are objects, the others are malformed
    texts = ["{}", ' {"a": [1]} ', '{"devices": null}', "{} x", "{}{}", "{'a': 1}", "{}]", "[]", "null", "1", "", '{"a"', None]
    rows = [("t", 0, i, None, None if x is None else bytearray(x.encode())) for i, x in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert [r.offset for r in classify_camera_messages(df).where("not malformed").orderBy("offset").collect()] == [0, 1, 2]


def test_csv_keeps_spaces_line_breaks_and_large_numbers(spark, tmp_out):
    from quarry.sources.files import scan_csv, write_csv

    rows = [(" Ann ", 12345678.0), ('a\n"b",c', 0.00001), (None, None)]
    path = os.path.join(tmp_out, "csv")
    write_csv(spark.createDataFrame(rows, "name string, sal double"), path)
    got = {(r.name, r.sal) for r in (r for r in scan_csv(spark, path).toDF("name", "sal").collect())}
    assert got == {(" Ann ", "12345678.0"), ('a\n"b",c', "0.00001"), (None, None)}


def test_fee_uses_the_whole_discount(spark):
    from quarry.plans.sales import top_agent_in_period

    rows = [(1, 1, dt.date(1995, 3, 2), 100.0, 0.045)]
    df = spark.createDataFrame(rows, "l_partkey long, l_suppkey long, l_shipdate date, l_extendedprice double, l_discount double")
    assert str(top_agent_in_period(df).first().total_fee) == "4.50"


def test_sorted_export_keeps_rows_in_order_across_files(spark, odd_dir, tmp_out):
    log = spark.read.parquet(f"{odd_dir}/station_log.parquet")
    telecom.export_sorted(log.repartition(3), f"{tmp_out}/sorted")
    rows = telecom.read_sorted(spark, f"{tmp_out}/sorted").collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(key, (r[1:] for r in rows))) == sorted(map(key, log.select("phone", "time", "station_id", "status").collect()))
    spans = {}
    for row in rows:
        spans.setdefault(row.file_no, []).append(key(row[1:]))
    assert sorted(spans) == list(range(len(spans)))
    assert all(max(spans[n]) <= min(spans[n + 1]) for n in range(len(spans) - 1))
