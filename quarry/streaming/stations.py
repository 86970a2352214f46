"""Phone visits to base stations, kept current while connection records stream in."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.times import compact_time
from quarry.session import work_path
from quarry.sources.tables import load_stream
from quarry.streaming.history import keyed_state_store, results_of_history
from quarry.streaming.runner import changelog_each_batch, drain, latest_by_key, with_trigger

DAY_SECONDS = 86_400


def visits_in(events: list[int], following: int | None) -> Iterator[tuple[int, int | None]]:
    """(enter, exit) of each visit; exit is None while it lasts.

    An event is twice its time in seconds, plus one if the phone leaves.  An enter directly
    followed by an exit is a visit, and so is an enter that nothing follows.
    """
    for event, after in zip(events, [*events[1:], following]):
        if event % 2 == 0 and (after is None or after % 2):
            yield event // 2, None if after is None else after // 2


def live_station_visits(station_log: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish new, corrected and withdrawn visits after each batch; see :func:`read_visits`.

    Rows with another status than '1' or '0' or an invalid time are left out.  A late row
    corrects the visits published before.  The state holds one list of events for each phone,
    station and day, so a batch reads and writes only the days its rows fall on.
    """
    seconds = F.unix_seconds(compact_time(F.col("time").cast("string")))
    events = (
        station_log.where(F.col("status").isin("1", "0"))
        .select("phone", "station_id", seconds.alias("seconds"), (F.col("status") == "0").cast("long").alias("leaves"))
        .where("seconds is not null")
        .select("phone", "station_id", (F.col("seconds") * 2 + F.col("leaves")).alias("event"),
                F.floor(F.col("seconds") / DAY_SECONDS).cast("long").alias("stretch"))
    )
    with keyed_state_store(station_log.sparkSession):
        writer = (
            results_of_history(events, ["phone", "station_id"], visits_in).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(changelog_each_batch(out_path))
        )
        return with_trigger(writer, trigger).start()


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """The visits as they stand, finished and open."""
    current = latest_by_key(spark, path, ["phone", "station_id", "start"]).where("holds")
    return current.select(
        "phone", "station_id", F.timestamp_seconds("start").alias("enter_time"),
        F.timestamp_seconds("value").alias("exit_time"), (F.col("value") - F.col("start")).alias("seconds"),
    )


def live_station_visits_job(spark, data_dir):
    base = work_path(spark, "live_station_visits")
    drain(live_station_visits(load_stream(spark, data_dir, "station_log"), f"{base}/out", f"{base}/checkpoint"))
    return read_visits(spark, f"{base}/out")


LIVE_STATION_VISITS_SQL = """
WITH v AS (
  SELECT DISTINCT phone, station_id, status, try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') AS t FROM station_log
  WHERE status IN ('1', '0') AND regexp_full_match(CAST(time AS VARCHAR), '[0-9]{14}')),
o AS (SELECT *, lead(status) OVER w AS next_status, lead(t) OVER w AS next_t FROM v WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY phone, station_id ORDER BY t, status DESC))
SELECT phone, station_id, t AS enter_time, next_t AS exit_time, CAST(epoch(next_t) - epoch(t) AS BIGINT) AS seconds
FROM o WHERE status = '1' AND coalesce(next_status, '0') = '0'
"""
