"""Catalog tables and views: create, append by position, replace partitions, share views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str],
                 location: str, fmt: str = "parquet") -> None:
    """Create a partitioned table at ``location`` unless it exists.

    Partition columns are moved last, matching how Spark stores them.
    """
    ordered = T.StructType(
        [f for f in schema.fields if f.name not in partition_by]
        + [schema[p] for p in partition_by]
    )
    parts = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(ordered)}) USING {fmt} {parts} LOCATION '{location}'"
    )


def insert_into_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) by position after selecting the table's column order.

    ``insertInto`` matches columns by position, not by name; selecting the target's
    columns by name first makes the write safe against a different column order.
    """
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.insertInto(table, overwrite=overwrite)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running a load for the same partitions replaces them instead of doubling rows,
    and leaves every other partition alone.  ``insertInto`` reads the overwrite mode
    from the session, so it is switched to dynamic for this write only.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*target_cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str, replace: bool = True) -> DataFrame:
    """Run SQL against ``df`` registered as a session view.

    ``replace=False`` uses ``createTempView``, which fails when the name is taken.
    """
    if replace:
        df.createOrReplaceTempView(view)
    else:
        df.createTempView(view)
    return spark.sql(query)


def sql_over_global_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """SQL over a view visible to every session of the application (``global_temp``)."""
    df.createOrReplaceGlobalTempView(view)
    return spark.sql(query.replace("{view}", f"global_temp.{view}"))


def point_table_at(spark: SparkSession, df: DataFrame, table: str, base_path: str) -> None:
    """Write ``df`` as a new version folder under ``base_path`` and point ``table`` at it.

    Used for small keyed tables that are rewritten by a merge (offsets, latest state):
    readers of the old version are not disturbed, and the table switches in one
    catalog operation once the new version is completely written.
    """
    import uuid

    version = f"{base_path}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} ({ddl_columns(df.schema)}) USING parquet LOCATION '{version}'")


def _partition_literal(value) -> str:
    import datetime as dt

    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def attach_partition(spark: SparkSession, table: str, column: str, value, path: str) -> None:
    """Make partition ``column=value`` of ``table`` read the files at ``path``.

    A new partition is added; an existing one is switched to ``path``, which replaces
    its content without copying data (the files it pointed at before are left alone).
    """
    spec = f"`{column}`={_partition_literal(value)}"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}'")
