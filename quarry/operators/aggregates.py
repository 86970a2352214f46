"""Aggregations beyond a single ``groupBy().agg()``.

Every operator here relies on Spark's partial (map-side) aggregation, so a hot key is
reduced inside each task before the shuffle.  Results never depend on how rows are
split over partitions: where an old-style reducer used the partition as a hidden group,
an explicit ``subgroup`` column takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_seeded(df: DataFrame, value: str, seed, subgroup: str | None = None) -> DataFrame:
    """Global sum with a starting value, counted once -- or once per subgroup if given."""
    total = F.coalesce(F.sum(value), F.lit(0))
    if subgroup is None:
        return df.agg((F.lit(seed) + total).alias("result"))
    return df.agg((F.lit(seed) * F.count_distinct(subgroup) + total).alias("result"))


def concat_by_key(df: DataFrame, keys: list[str], value: str, order: list, sep: str = ",",
                  name: str = "joined") -> DataFrame:
    """Values of each group joined with ``sep`` in an explicit order (``listagg``)."""
    order_sql = ", ".join(order)
    return df.groupBy(*keys).agg(
        F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {order_sql})").alias(name)
    )


def mean_by_key(df: DataFrame, keys: list[str], value: str, truncate: bool = False, name: str = "mean") -> DataFrame:
    """Mean per key; ``truncate`` gives integer ``sum div count`` instead of ``avg``."""
    if truncate:
        return df.groupBy(*keys).agg(F.expr(f"sum({value}) div count({value})").alias(name))
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def two_level_agg(df: DataFrame, keys: list[str], subgroup: list[str], value: Column, inner=F.max,
                  outer=F.sum, name: str = "result") -> DataFrame:
    """``outer`` over subgroups of ``inner`` within each subgroup (e.g. sum of daily peaks)."""
    per_sub = df.groupBy(*keys, *subgroup).agg(inner(value).alias("__inner"))
    return per_sub.groupBy(*keys).agg(outer("__inner").alias(name))


def seeded_sum_by_key(df: DataFrame, keys: list[str], value: str, seed, subgroup: str | None = None,
                      name: str = "result") -> DataFrame:
    """Sum per key plus ``seed`` (times the number of subgroups holding the key, if given)."""
    seeds = F.lit(seed) * (F.count_distinct(subgroup) if subgroup else F.lit(1))
    return df.groupBy(*keys).agg((F.sum(value) + seeds).alias(name))


def count_by_value(df: DataFrame, name: str = "occurrences") -> DataFrame:
    """How many times each distinct whole row occurs; nulls group together."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(name))


def arg_extrema(df: DataFrame, keys: list[str], value: str, at: str) -> DataFrame:
    """Largest and smallest ``value`` per key and the smallest ``at`` reaching each.

    Both are single aggregates over structs, so they combine map-side.
    """
    hi = F.max(F.struct(F.col(value), F.negative(F.unix_date(at) if _is_date(df, at) else F.col(at))))
    lo = F.min(F.struct(F.col(value), F.col(at)))
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(hi.alias("__hi"), lo.alias("__lo"))
    hi_at = F.col("__hi").getField("col2")
    hi_at = F.date_from_unix_date(F.negative(hi_at)) if _is_date(df, at) else F.negative(hi_at)
    return out.select(
        *keys,
        F.col("__hi")[value].alias(f"max_{value}"),
        hi_at.alias(f"max_{at}"),
        F.col("__lo")[value].alias(f"min_{value}"),
        F.col("__lo")[at].alias(f"min_{at}"),
    )


def _is_date(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() == "date"


def describe_column(df: DataFrame, value: str) -> DataFrame:
    """count, mean, stddev (sample), min, max of one column as (statistic, value DOUBLE) rows."""
    stats = df.agg(
        F.count(value).cast("double").alias("count"),
        F.avg(value).cast("double").alias("mean"),
        F.stddev_samp(value).cast("double").alias("stddev"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    return stats.unpivot([], ["count", "mean", "stddev", "min", "max"], "statistic", "value")


def salted_count(df: DataFrame, keys: list[str], salts: int = 8, name: str = "count",
                 salt_from: list[str] | None = None) -> DataFrame:
    """Count per key in two steps through ``salts`` sub-keys per key.

    The salt is a hash of the row's columns (``salt_from``, default all), so the result
    is repeatable and independent of partitioning.  The first step spreads a hot key
    over ``salts`` reducers; the second adds at most ``salts`` partial counts per key.
    """
    cols = salt_from or df.columns
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    partial = salted.groupBy(*keys, "__salt").agg(F.count("*").alias("__c"))
    return partial.groupBy(*keys).agg(F.sum("__c").cast("long").alias(name))


def share_of_total(df: DataFrame, condition: Column, counted: Column | None = None,
                   names=("matching", "total", "share")) -> DataFrame:
    """One pass: rows meeting ``condition``, rows counted, and their ratio (null if none)."""
    total = F.count(counted) if counted is not None else F.count("*")
    matching = F.count_if(condition)
    return df.agg(matching.alias(names[0]), total.alias(names[1])).withColumn(
        names[2], F.try_divide(F.col(names[0]).cast("double"), F.col(names[1]))
    )


def frequency_map(df: DataFrame, keys: list[str], item: str, name: str = "counts") -> DataFrame:
    """Per group, a map from each non-null ``item`` to its row count (empty map if none).

    Counted per (group, item) first, so only one row per distinct pair is shuffled into
    the map-building step.  Entries are ordered by item.
    """
    pairs = df.groupBy(*keys, item).agg(F.count("*").alias("__n"))
    entry = F.when(F.col(item).isNotNull(), F.struct(F.col(item).alias("key"), F.col("__n").alias("value")))
    return pairs.groupBy(*keys).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name))


def merge_frequency_maps(maps: DataFrame, keys: list[str], name: str = "counts") -> DataFrame:
    """One map per group from several, such as the stored maps of single days: counts are added up.

    Merging gives what :func:`frequency_map` gives for all the rows behind the maps, without
    reading them.
    """
    entries = maps.select(*keys, F.explode_outer(name).alias("key", "value")).groupBy(*keys, "key").agg(F.sum("value").alias("value"))
    entry = F.when(F.col("key").isNotNull(), F.struct("key", "value"))
    return entries.groupBy(*keys).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name))


def repeat_list_by_key(df: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
    """Per group, every ``item`` value of its rows (repeats kept) in ascending order.

    Rows are first reduced to (group, item, count), so the shuffle carries one row per
    distinct pair; the list is rebuilt by repeating each item ``count`` times.  Null
    items are kept and sort first.
    """
    pairs = df.groupBy(*keys, item).agg(F.count("*").alias("__n"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(item).alias("v"), F.col("__n").alias("n"))))
    return pairs.groupBy(*keys).agg(
        F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["n"].cast("int")))).alias(name)
    )
