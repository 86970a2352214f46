"""Streaming pipelines: restarts, retried batches, late rows and redeliveries."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from quarry.plans.text import word_counts
from quarry.streaming import camera as camera_streams
from quarry.streaming.runner import drain, read_newest
from quarry.streaming.text import archive_lines, per_batch_word_count, read_archive, running_word_count, text_stream
from quarry.streaming.weblogs import drop_blocked


def _write_text(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(folder)


def test_running_word_count_survives_restart(spark, tmp_out):
    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _write_text(spark, src, ["a b  a", "", "Spark spark"])
    drain(running_word_count(text_stream(spark, src), out, ckpt))
    drain(running_word_count(text_stream(spark, src), out, ckpt))  # restart with nothing new: no double counting
    _write_text(spark, src, ["b\tc\r", "a"])  # arrives while the job is stopped
    drain(running_word_count(text_stream(spark, src), out, ckpt))
    got = {r["word"]: r["count"] for r in read_newest(spark, out).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "Spark": 1, "spark": 1}


def test_per_batch_word_count_counts_each_batch_alone(spark, tmp_out):
    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    _write_text(spark, src, ["the cat the", "mat"])
    drain(per_batch_word_count(text_stream(spark, src), out, ckpt, min_length=None))
    _write_text(spark, src, ["the end"])
    drain(per_batch_word_count(text_stream(spark, src), out, ckpt, min_length=None))
    got = sorted((r["batch_id"], r["word"], r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, "cat", 1), (0, "mat", 1), (0, "the", 2), (1, "end", 1), (1, "the", 1)]


def test_line_archive_keeps_every_line_once_across_restarts(spark, tmp_out):
    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    first = ["x\r", "", "dup", "dup"]
    _write_text(spark, src, first)
    drain(archive_lines(text_stream(spark, src), out, ckpt))
    _write_text(spark, src, ["y"])
    drain(archive_lines(text_stream(spark, src), out, ckpt))
    drain(archive_lines(text_stream(spark, src), out, ckpt))
    assert sorted(r["line"] for r in read_archive(spark, out).collect()) == sorted(first + ["y"])


def test_offsets_never_move_backwards(spark, tmp_out):
    table = f"offs_{uuid.uuid4().hex[:8]}"
    base = os.path.join(tmp_out, table)
    schema = "consumer_group string, topic string, partition int, next_offset long"
    camera_streams.merge_offsets(spark, spark.createDataFrame([("g", "t", 0, 10), ("g", "t", 1, 5)], schema), table, base)
    camera_streams.merge_offsets(spark, spark.createDataFrame([("g", "t", 0, 7), ("g", "t", 2, 1)], schema), table, base)
    got = sorted((r["partition"], r["next_offset"]) for r in spark.table(table).collect())
    assert got == [(0, 10), (1, 5), (2, 1)]


def test_redelivered_camera_messages_stored_once(spark, tmp_out):
    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    # made-up broker messages; the second file redelivers offset 0 and adds offset 1
    msg = b'{"devices":{"cameras":{"device_id":"c1","last_event":{"has_person":true}}}}'
    first = spark.createDataFrame([("t", 0, 0, None, None, msg), ("t", 0, 0, None, None, msg)], schema)
    first = first.withColumn("timestamp", F.lit("2024-03-01 00:00:00").cast("timestamp"))
    first.write.mode("append").parquet(src)

    def stream():
        return spark.readStream.schema(first.schema).parquet(src)

    drain(camera_streams.camera_resumable_sink(stream(), out, ckpt))
    second = first.union(first.withColumn("offset", F.lit(1).cast("long")).withColumn("value", F.lit(b"oops")))
    second.write.mode("append").parquet(src)
    drain(camera_streams.camera_resumable_sink(stream(), out, ckpt))
    stored = camera_streams.read_stored_events(spark, out)
    assert [(r["offset"], r["device_id"]) for r in stored.collect()] == [(0, "c1")]
    assert spark.read.parquet(os.path.join(out, "quarantine")).select("offset").collect()[0][0] == 1


def test_blocklist_only_blocks_true_entries(spark):
    texts = ["1|1.1.1.1|a", "2|2.2.2.2|b|x", "3|3.3.3.3", "no-bar", "4|1.1.1.1|d", "1.1.1.1|5|e", "|", "6|| 1.1.1.1", None]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    block = spark.createDataFrame([("1.1.1.1", True), ("2.2.2.2", False), ("3.3.3.3", None)], "ip string, blocked boolean")
    block = block.union(block)
    got = sorted((r["ip"], r["rest"]) for r in drop_blocked(lines, block).collect())
    assert got == [("", ""), ("", "6| 1.1.1.1"), ("2.2.2.2", "2|b|x"), ("3.3.3.3", "3"), ("5", "1.1.1.1|e")]


def test_word_counts_match_plain_python(spark):
    texts = ["a  b\tc\r\nd", "é é", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    want = {}
    for t in texts:
        for w in (t or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" "):
            if w:
                want[w] = want.get(w, 0) + 1
    assert {r["word"]: r["count"] for r in word_counts(df).collect()} == want


def test_table_stored_as_several_files_streams_like_one_file(spark, tmp_out, small_dir):
    from quarry.sources.tables import load_stream, load_table

    whole = load_table(spark, small_dir, "ad_log")
    whole.repartition(3).write.parquet(os.path.join(tmp_out, "ad_log.parquet"))
    for folder in (small_dir, tmp_out):
        out, ckpt = os.path.join(tmp_out, uuid.uuid4().hex), os.path.join(tmp_out, uuid.uuid4().hex)
        query = load_stream(spark, folder, "ad_log").writeStream.format("parquet").option("checkpointLocation", ckpt)
        drain(query.trigger(availableNow=True).start(out))
        assert spark.read.parquet(out).count() == whole.count()


def test_lagging_partition_and_redelivery(spark, tmp_out):
    from quarry.streaming.camera import camera_resumable_sink, read_stored_events

    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    # made-up messages: partition 1 first delivers 20 days behind partition 0, then once more
    message = lambda p, day: ("t", p, 1, dt.datetime(2024, 3, day), None, bytearray(b'{"devices": null}'))
    for batch in ([message(0, 25)], [message(1, 5)], [message(1, 5)]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(src)
        drain(camera_resumable_sink(spark.readStream.schema(schema).parquet(src), out, ckpt))
    assert sorted(r.partition for r in read_stored_events(spark, out).collect()) == [0, 1]


def test_compacted_changelog_reads_the_same(spark, tmp_out):
    from quarry.streaming.runner import changelog_each_batch, compact_changelog, latest_by_key

    log, snaps = os.path.join(tmp_out, "log"), os.path.join(tmp_out, "snaps")
    publish = changelog_each_batch(log)
    schema = "k string, n long"
    publish(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    publish(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact_changelog(spark, log, ["k"], snaps) == 1
    publish(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    publish(spark.createDataFrame([("a", 2)], schema), 1)  # a re-run batch rewrites its own folder

    def rows(d):
        return sorted((str(r["k"]), r["n"]) for r in d.collect())

    want = [("None", 1), ("a", 2), ("b", 5), ("c", 1)]
    assert rows(latest_by_key(spark, log, ["k"])) == want
    assert rows(latest_by_key(spark, log, ["k"], snaps)) == want
    assert compact_changelog(spark, log, ["k"], snaps) == 2
    assert rows(latest_by_key(spark, log, ["k"], snaps)) == want


def test_visits_are_corrected_by_late_rows_across_days_and_restarts(spark, tmp_out):
    from quarry.streaming.stations import live_station_visits, read_visits

    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    schema = "phone string, time string, station_id string, status string"

    def load(*rows):
        spark.createDataFrame([("p", time, "s", status) for time, status in rows], schema).coalesce(1) \
            .write.mode("append").parquet(src)
        for _ in range(2):  # the second run finds nothing new
            drain(live_station_visits(spark.readStream.schema(schema).parquet(src), out, ckpt))
        return sorted((r.enter_time.strftime("%d %H:%M"), r.seconds) for r in read_visits(spark, out).collect())

    assert load(("20240301100000", "1"), ("20240301100000", "1"), ("20240301100000", "9"), ("2024", "0")) == [("01 10:00", None)]
    assert load(("20240303100000", "0")) == [("01 10:00", 2 * 86400)]
    assert load(("20240302100000", "1")) == [("02 10:00", 86400)]  # the first enter is no visit any more
    # Entering and leaving in one second is a visit; the enter of the day before is none any more.
    assert load(("20240301101000", "0"), ("20240303100000", "1")) == [("01 10:00", 600), ("03 10:00", 0)]


def test_stations_of_one_phone_share_their_state(spark, tmp_out):
    from quarry.streaming.stations import live_station_visits, read_visits

    src, out, ckpt = (os.path.join(tmp_out, d) for d in ("in", "out", "ckpt"))
    schema = "phone string, time string, station_id string, status string"
    stations = [None, *(f"s{i}" for i in range(19))]
    for hour, status in ((10, "1"), (11, "0")):
        rows = [(phone, f"20240301{hour}0000", station, status) for phone in ("p", "q") for station in stations]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        query = drain(live_station_visits(spark.readStream.schema(schema).parquet(src), out, ckpt))
        seconds = None if status == "1" else 3600
        assert {tuple(r) for r in read_visits(spark, out).select("phone", "station_id", "seconds").collect()} == {
            (phone, station, seconds) for phone in ("p", "q") for station in stations}
    # One day of each phone and station, and one list of known days for each phone.
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 2 * 20 + 2
