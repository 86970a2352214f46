"""Smaller pieces of the API: character explosion, date parts, record tables, JSON
streams, preview sinks and timed triggers."""

import collections
import json
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import explode_chars, split_first, tokens
from quarry.functions.times import date_parts
from quarry.sources.streams import decode_text_value, encode_messages, json_stream
from quarry.streaming.runner import drain, preview, with_trigger


def test_explode_chars(spark):
    df = spark.createDataFrame([(["ab", "", "c😀"],)], "a array<string>")
    assert [r[0] for r in df.select(explode_chars(F.col("a"))).collect()] == ["a", "b", "c", "😀"]


def test_tokens_and_split_first(spark):
    df = spark.createDataFrame([('x,y.z#a/b<c>d:e[f]g(h)i-j"k+l`m n\tq',), ("no-sep",)], "s string")
    toks = df.select(tokens(F.col("s")).alias("t")).first()["t"]
    assert toks == list("xyzabcdefghijklm") + ["n\tq"]
    before, after = split_first(F.col("s"), "|")
    assert df.select(before, after).collect()[1] == (None, None)


def test_date_parts(spark):
    df = spark.createDataFrame([("2024-03-05",), ("2024-02-30",), (None,)], "d string")
    y, m, d = date_parts(F.col("d"))
    assert [tuple(r) for r in df.select(y, m, d).collect()] == [(2024, 3, 5), (None, None, None), (None, None, None)]


def test_table_from_records(spark):
    Student = collections.namedtuple("Student", ["id", "name", "gender", "age"])
    # made-up people for the test
    df = spark.createDataFrame([Student(1, "Ann", "F", 20), Student(2, "Bo", "M", 22)])
    assert df.columns == ["id", "name", "gender", "age"] and df.agg(F.sum("age")).first()[0] == 42


def test_json_stream_and_preview_sink(spark, tmp_out):
    src = os.path.join(tmp_out, "json")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.json"), "w") as fh:
        for i in range(5):
            fh.write(json.dumps({"item_id": i, "img_name": f"img{i}.jpg"}) + "\n")
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("img_name", T.StringType())])
    q = preview(json_stream(spark, src, schema).where("item_id % 2 = 0"), "preview_items")
    drain(q)
    assert sorted(r["item_id"] for r in spark.table("preview_items").collect()) == [0, 2, 4]


def test_processing_time_trigger_runs_until_stopped(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    spark.createDataFrame([("a",)], "value string").write.text(src)
    stream = spark.readStream.text(src)
    q = with_trigger(stream.writeStream.format("memory").queryName("timed_lines"), {"processingTime": "1 second"}).start()
    deadline = time.time() + 60
    while time.time() < deadline and spark.table("timed_lines").count() == 0:
        time.sleep(0.5)
    q.stop()
    assert spark.table("timed_lines").count() == 1


def test_message_encode_decode(spark):
    # made-up movie rows encoded as topic messages and decoded back
    rows = spark.createDataFrame([(7, "Tom's", "Comedy")], "id long, title string, genres string")
    msgs = encode_messages(rows, "id", ["id", "title", "genres"])
    assert msgs.first() == ("7", "7::Tom's::Comedy")
    raw = msgs.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.current_timestamp().alias("timestamp"), F.col("key").cast("binary").alias("key"),
                      F.col("value").cast("binary").alias("value"))
    assert decode_text_value(raw).select("key", "value").first() == ("7", "7::Tom's::Comedy")
