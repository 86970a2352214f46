"""Decoding camera messages delivered by a message broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.times import iso_millis_time

# Leaves are read as text and converted afterwards, so a field of an unexpected JSON
# type becomes null instead of marking the whole message malformed.
_EVENT = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("has_sound", "has_motion", "has_person", "start_time", "end_time")]
)
CAMERA_SCHEMA = T.StructType(
    [
        T.StructField(
            "devices",
            T.StructType(
                [
                    T.StructField(
                        "cameras",
                        T.StructType(
                            [T.StructField("device_id", T.StringType()), T.StructField("last_event", _EVENT)]
                        ),
                    )
                ]
            ),
        )
    ]
)

DECODED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "device_id",
    "has_sound", "has_motion", "has_person", "start_time", "end_time",
]


def _flag(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def _is_json_object(text: Column) -> Column:
    """One whole object and nothing else.

    The parser stops after the first value, so text behind it shows only when the value is
    put inside a list and inside another object.
    """
    forms = [text, F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"d":'), text, F.lit("}"))]
    ok = text.rlike(r"^[ \t\r\n]*\{") & F.is_valid_utf8(text)
    for form in forms:
        ok = ok & F.try_parse_json(form).isNotNull()
    return F.coalesce(ok, F.lit(False))


def classify_camera_messages(messages: DataFrame) -> DataFrame:
    """Decode ``value`` (UTF-8 JSON) into typed event columns plus ``malformed``.

    A message is malformed when its value is not exactly one JSON object in UTF-8.  Missing or null fields
    give null; times are ``yyyy-MM-ddTHH:mm:ss.SSSZ`` UTC and unparseable ones give null.
    """
    text = F.col("value").cast("string")
    doc = F.from_json(text, CAMERA_SCHEMA)
    cam = doc["devices"]["cameras"]
    ev = cam["last_event"]
    return messages.select(
        "topic", "partition", "offset", "timestamp", "value",
        cam["device_id"].alias("device_id"),
        _flag(ev["has_sound"]).alias("has_sound"),
        _flag(ev["has_motion"]).alias("has_motion"),
        _flag(ev["has_person"]).alias("has_person"),
        iso_millis_time(ev["start_time"]).alias("start_time"),
        iso_millis_time(ev["end_time"]).alias("end_time"),
        (~_is_json_object(text)).alias("malformed"),
    )


def decoded_events(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("malformed")).select(*DECODED_COLUMNS)


def malformed_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("malformed")).select("topic", "partition", "offset", "timestamp", "value")
