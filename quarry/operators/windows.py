"""Window operators, including split forms that keep a hot group off a single task.

Spark evaluates a window partition in one task.  Where a group may hold a large share
of all rows (a hot product, phone or user), the ``*_chunked`` operators split each group
into ordered chunks (for example one per day), work inside the chunks in parallel and
stitch chunk boundaries together through a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``groups``; null keys match null keys."""
    named = groups.select(*[F.col(k).alias(f"__g_{i}") for i, k in enumerate(keys)], *[c for c in groups.columns if c not in keys])
    same = [rows[k].eqNullSafe(named[f"__g_{i}"]) for i, k in enumerate(keys)]
    return rows.join(named, same).drop(*[f"__g_{i}" for i in range(len(keys))])


def _bucketed_prefix(df: DataFrame, key: Column, order: list, weight: Column | None, name: str,
                     buckets: int | None, rel_error: float) -> DataFrame:
    """Sum of ``weight`` (1 per row when None) over all rows before each row in
    ``order``, where ``key`` is a numeric column non-decreasing in ``order``.

    Bucket bounds come from approximate quantiles of ``key`` (a few numbers collected
    once), rows are summed inside each bucket in parallel, and each bucket adds the total
    of the buckets before it from a table with one row per bucket.
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("__k", F.coalesce(key.cast("double"), F.lit(float("-inf"))))
    keyed = keyed.withColumn("__w", (weight if weight is not None else F.lit(1)).cast("long"))
    bounds = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = sorted({b for b in keyed.approxQuantile("__k", probs, rel_error)
                         if b is not None and b not in (float("inf"), float("-inf"))})
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__k", outputCol="__b", handleInvalid="keep").transform(keyed)
    w_in = Window.partitionBy("__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__local", F.coalesce(F.sum("__w").over(w_in), F.lit(0)))
    sizes = bucketed.groupBy("__b").agg(F.sum("__w").alias("__n"))
    offsets = sizes.select(
        "__b",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    return (
        local.join(F.broadcast(offsets), "__b")
        .withColumn(name, (F.col("__off") + F.col("__local")).cast("long"))
        .drop("__k", "__w", "__b", "__local", "__off")
    )


def row_index(df: DataFrame, order: list, name: str = "row_index", buckets: int | None = None,
              rel_error: float = 0.001) -> DataFrame:
    """Consecutive 0-based index in ``order`` (first column numeric, ascending).

    ``zipWithIndex`` without the single-task window: bucket boundaries are fixed once
    from approximate quantiles of the first order column, rows are numbered inside each
    bucket in parallel, and each bucket's offset is the sum of the sizes of the buckets
    before it (a table with one row per bucket, broadcast: its size is the bucket count).
    """
    order_cols = _as_cols(order)
    return _bucketed_prefix(df, order_cols[0], order_cols, None, name, buckets, rel_error)


def rank_by_value(df: DataFrame, value: str, name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Rank rows by numeric ``value`` descending with gaps after ties: 1 + rows with a
    larger value.

    A global ``rank() OVER (ORDER BY ...)`` runs in one task.  Here the rows are reduced
    to a histogram (distinct value -> rows), the histogram gets a bucketed prefix sum
    of row counts in descending value order, and rows take their rank from it by an
    equi-join on the value.
    """
    hist = df.groupBy(value).agg(F.count("*").alias("__n"))
    ranks = _bucketed_prefix(hist, -F.col(value), [F.col(value).desc()], F.col("__n"), "__before", buckets, 0.001)
    ranks = ranks.select(value, (F.col("__before") + 1).cast("int").alias(name))
    return df.join(ranks, value)


def quantile_part(df: DataFrame, value: str, parts: int = 64) -> Column:
    """Which of ``parts`` ranges, each with about as many rows of ``df``, ``value`` lies in.

    Never decreases with ``value``, nulls first, so behind a leading order column it cuts a
    large group further.  The bounds are found once and become part of the expression.
    """
    bounds = df.approxQuantile(value, [i / parts for i in range(1, parts)], 0.1 / parts)
    below = F.filter(F.lit(sorted(set(bounds))).cast("array<double>"), lambda bound: bound < F.col(value))
    return F.size(below)


def running_sum_chunked(df: DataFrame, partition: list[str], chunk: str, order: list, value: str,
                        name: str) -> DataFrame:
    """Running sum of non-null ``value`` per ``partition`` in ``order`` (0 when none yet).

    ``chunk`` must never decrease in ``order`` (for example a leading date).  Rows are summed
    within each (partition, chunk) in parallel; each chunk then adds the total of the
    chunks before it, taken from a one-row-per-chunk table.
    """
    order_cols = _as_cols(order)
    w_in = Window.partitionBy(*partition, chunk).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("__local", F.coalesce(F.sum(value).over(w_in), F.lit(0.0)))
    totals = df.groupBy(*partition, chunk).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("__tot"))
    w_chunks = Window.partitionBy(*partition).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, chunk, F.coalesce(F.sum("__tot").over(w_chunks), F.lit(0.0)).alias("__off"))
    return (
        _join_groups(local, offsets, [*partition, chunk])
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__local", "__off")
    )


def next_value_chunked(df: DataFrame, partition: list[str], chunk: Column, order: list, value: str,
                       name: str) -> DataFrame:
    """``lead(value)`` per ``partition`` in ``order``, computed chunk by chunk.

    ``chunk`` is an expression that is non-decreasing in ``order`` (for example the day
    of a timestamp).  Inside a chunk the next row comes from a window over that chunk;
    the last row of a chunk takes the first row of the next non-empty chunk of the same
    partition, found in a table with one row per chunk.
    """
    order_cols = _as_cols(order)
    with_chunk = df.withColumn("__c", chunk)
    w = Window.partitionBy(*partition, "__c").orderBy(*order_cols)
    nxt = with_chunk.withColumn("__next", F.lead(F.struct(F.col(value).alias("v"))).over(w))
    heads = with_chunk.groupBy(*partition, "__c").agg(
        F.min_by(F.col(value), F.struct(*order_cols)).alias("__head")
    )
    w_heads = Window.partitionBy(*partition).orderBy("__c")
    following = heads.select(
        *partition, "__c", F.lead(F.struct(F.col("__head").alias("v"))).over(w_heads).alias("__next_head")
    )
    return (
        _join_groups(nxt, following, [*partition, "__c"])
        .withColumn(name, F.coalesce(F.col("__next"), F.col("__next_head"))["v"])
        .drop("__c", "__next", "__next_head")
    )


def group_stats_per_row(df: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Every row with aggregates of its group (``count(*) OVER (PARTITION BY k)`` style).

    The aggregates are computed with partial aggregation to one row per group and joined
    back, so the full table is never shuffled by the group key; AQE broadcasts the group
    table when its measured size is small.
    """
    stats = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    stats = stats.select(*[F.col(k).alias(f"__g_{k}") for k in keys], *aggs)
    cond = [df[k].eqNullSafe(stats[f"__g_{k}"]) for k in keys]
    return df.join(stats, cond).select(*[df[c] for c in df.columns], *[stats[n] for n in aggs])


def moving_avg_chunked(df: DataFrame, partition: list[str], chunk: str, order: list, value: str, before: int,
                       after: int, name: str) -> DataFrame:
    """Mean of non-null ``value`` over rows -before..+after per ``partition`` in ``order``.

    ``chunk`` must never decrease in ``order`` and fix its first column.  Frames are evaluated inside each
    (partition, chunk) in parallel; the rows a frame needs from neighbouring chunks are
    at most the last ``before`` and first ``after`` rows of each chunk, collected in a
    small edge table (a few rows per chunk) whose own ordered lag/lead gives every chunk
    the values just before and after it.
    """
    order_cols = _as_cols(order)
    rest = order_cols[1:]
    w_part = Window.partitionBy(*partition, chunk)
    w_ord = w_part.orderBy(*rest) if rest else w_part.orderBy(F.lit(1))
    frame = w_ord.rowsBetween(-before, after)
    v = F.col(value)
    base = df.select(
        "*",
        F.row_number().over(w_ord).alias("__p"),
        F.count("*").over(w_part).alias("__n"),
        F.sum(v).over(frame).alias("__s"),
        F.count(v).over(frame).alias("__c"),
    )
    p, n = F.col("__p"), F.col("__n")
    edges = base.where((p <= after) | (p > n - before) | (p == 1) | (p == n)).select(*partition, chunk, "__p", "__n",
                                                                                     F.struct(v.alias("v")).alias("__x"))
    w_edges = Window.partitionBy(*partition).orderBy(chunk, "__p")
    prev = F.array(*[F.lag("__x", k).over(w_edges) for k in range(1, before + 1)]) if before else F.array()
    nxt = F.array(*[F.lead("__x", k).over(w_edges) for k in range(1, after + 1)]) if after else F.array()
    ctx = edges.select(*partition, chunk, "__p", "__n", prev.alias("__prev"), nxt.alias("__next"))
    heads = ctx.where(F.col("__p") == 1).select(*partition, chunk, "__prev")
    tails = ctx.where(F.col("__p") == F.col("__n")).select(*partition, chunk, "__next")
    per_chunk = _join_groups(heads, tails, [*partition, chunk])

    def extra(arr, take):
        picked = F.filter(F.slice(arr, 1, F.greatest(take, F.lit(0))), lambda x: x.isNotNull() & x["v"].isNotNull())
        return F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x["v"]), F.size(picked)

    joined = _join_groups(base, per_chunk, [*partition, chunk])
    sp, cp = extra(F.col("__prev"), F.lit(before) - p + 1) if before else (F.lit(0.0), F.lit(0))
    sn, cn = extra(F.col("__next"), p + after - n) if after else (F.lit(0.0), F.lit(0))
    total = F.coalesce(F.col("__s"), F.lit(0.0)) + sp + sn
    count = F.col("__c") + cp + cn
    return joined.withColumn(name, F.when(count > 0, total / count)).drop(
        "__p", "__n", "__s", "__c", "__prev", "__next"
    )
