"""Starting, draining and publishing helpers shared by the pipelines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments, e.g. ``{"processingTime": "10 seconds"}``.

    The default drains all available input and stops (``availableNow``).
    """
    return writer.trigger(**(trigger or {"availableNow": True}))


def drain(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query stops; re-raise its failure."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def per_batch_folder(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                     fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing batch ``n`` to ``<path>/batch_id=<n>`` (replaced on retry)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return publish


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The table of the newest batch, where every batch published the whole table.

    Each batch has a folder of its own, so readers find a complete table also while the next
    one is being written.
    """
    tables = spark.read.parquet(path)
    return tables.where(F.col("batch_id") == tables.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def changelog_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for update-mode aggregates: batch ``n`` writes only the keys whose
    value changed, to ``<path>/batch_id=<n>`` (replaced if the batch is re-run).

    The cost of a batch follows the keys it touched, not the size of the whole result;
    :func:`latest_by_key` reads the current table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return publish


def _newest_snapshot(spark: SparkSession, snapshot_root: str | None):
    """(through, rows) of the newest snapshot under ``snapshot_root``, or (None, None)."""
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    if not snapshot_root:
        return None, None
    try:
        snaps = spark.read.parquet(snapshot_root)
    except AnalysisException:
        return None, None
    through = snaps.agg(F.max("through")).first()[0]
    if through is None:
        return None, None
    return through, snaps.where(F.col("through") == through).drop("through")


def latest_by_key(spark: SparkSession, path: str, keys: list[str], snapshot_root: str | None = None) -> DataFrame:
    """Current value of every key of a changelog: its row from the newest batch.

    One aggregation with map-side combining (``max_by`` over the batch id); null keys
    form their own group.  With ``snapshot_root`` (see :func:`compact_changelog`) only the
    newest snapshot and the batches after it are read; older batch folders are skipped
    by partition pruning.
    """
    return latest_by_key_from(spark.read.parquet(path), keys, spark, snapshot_root)


def compact_changelog(spark: SparkSession, path: str, keys: list[str], snapshot_root: str) -> int | None:
    """Fold a changelog into a snapshot at ``<snapshot_root>/through=<n>``.

    ``n`` is the newest batch id present; the snapshot holds every key's value as of that
    batch, so later reads touch the snapshot and newer batches only.  Nothing is
    deleted.  Safe to run while the stream keeps appending batches.  Returns ``n``.
    """
    from pyspark.sql import functions as F

    newest = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    through, _ = _newest_snapshot(spark, snapshot_root)
    if through is not None and through >= newest:
        return through
    log_upto = spark.read.parquet(path).where(F.col("batch_id") <= newest)
    current = latest_by_key_from(log_upto, keys, spark, snapshot_root)
    current.write.mode("errorifexists").parquet(f"{snapshot_root}/through={newest}")
    return newest


def latest_by_key_from(log: DataFrame, keys: list[str], spark: SparkSession, snapshot_root: str | None) -> DataFrame:
    """:func:`latest_by_key` over an already filtered changelog ``log``."""
    from pyspark.sql import functions as F

    through, snap = _newest_snapshot(spark, snapshot_root)
    if through is not None:
        log = log.where(F.col("batch_id") > through).unionByName(
            snap.withColumn("batch_id", F.lit(through).cast(log.schema["batch_id"].dataType))
        )
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def preview(df: DataFrame, name: str, mode: str = "append", console: bool = False,
            trigger: dict | None = None) -> StreamingQuery:
    """Show each batch: on the console, or in an in-memory table ``name`` for inspection.

    For development only: neither sink survives a restart of the application.
    """
    writer = df.writeStream.outputMode(mode).queryName(name).format("console" if console else "memory")
    return with_trigger(writer, trigger).start()
