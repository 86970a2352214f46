"""Streaming usage leaderboard over ``product_usage`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.windows import rank_by_value
from quarry.streaming.runner import per_batch_folder, read_newest, with_trigger


def leaderboard(totals: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked by total duration (1 + products with a larger total); ranks <= n."""
    ranked = rank_by_value(totals.where(F.col("total_duration").isNotNull()), "total_duration", "rank")
    return ranked.where(F.col("rank") <= n).select("rank", "product_code", "total_duration")


def running_usage_leaderboard(stream: DataFrame, out_path: str, checkpoint: str, n: int = 3,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time totals per product in state; re-rank and publish after every batch.

    Ranking needs the whole table, which update mode would not deliver, so the totals
    run in complete mode (one row per product) and the ranking is a batch step.  It ranks the
    stored totals: added up again, a sum could differ in its last digits.
    ``read_newest(spark, f"{out_path}/ranking")`` gives the current ranking.
    """
    totals = stream.groupBy("product_code").agg(F.sum("duration").alias("total_duration"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_batch_folder(f"{out_path}/totals")(batch, batch_id)
        stored = batch.sparkSession.read.parquet(f"{out_path}/totals/batch_id={batch_id}")
        per_batch_folder(f"{out_path}/ranking")(leaderboard(stored, n), batch_id)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def running_usage_leaderboard_job(spark, data_dir):
    from quarry.session import work_path
    from quarry.sources.tables import load_stream
    from quarry.streaming.runner import drain

    base = work_path(spark, "usage_leaderboard")
    drain(running_usage_leaderboard(load_stream(spark, data_dir, "product_usage"), f"{base}/out",
                                    f"{base}/checkpoint"))
    return read_newest(spark, f"{base}/out/ranking").select("rank", "product_code", "total_duration")


RUNNING_USAGE_LEADERBOARD_SQL = """
WITH t AS (SELECT product_code, sum(duration) AS total_duration FROM product_usage GROUP BY 1
           HAVING count(duration) > 0)
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY total_duration DESC) AS INTEGER) AS rank, product_code,
                      total_duration FROM t) WHERE rank <= 3
"""
