"""Loading the named Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, spread_narrow: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.  Column pruning and filters reach the scan.

    ``spread_narrow`` is for inputs that feed CPU-heavy per-row work (text splitting,
    log parsing): see :func:`spread`.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_narrow else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than
    cores (for example one large unsplittable file), so per-row work runs in parallel.

    An input that is already split at least that finely is returned unchanged, so on a
    large table this adds no shuffle.  The repartition is deterministic on retry.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def load_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream.

    The table may be one file or a folder of files.  A file stream takes a plain path for a
    folder, so the path is written as a pattern, which fits both forms.  The schema comes from
    a batch read of the same files.  ``max_bytes_per_trigger`` ends a batch before the file that
    would make it larger; a batch has at least one file.
    """
    schema = load_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(table_path(folder, name).removesuffix("t") + "[t]")
