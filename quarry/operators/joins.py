"""Joins that need more than one ``DataFrame.join`` call.

* :func:`join_keys` -- inner/left/right equi-join with optional null-safe keys and a
  ``matched`` flag (a key-value pair join that can tell "no match" from a null value).
* :func:`cogroup` -- per key, the value lists of both sides.
* :func:`range_join` -- each point matched to every interval containing it, planned as a
  binned equi-join instead of a nested loop.
* :func:`find_overlaps` -- interval pairs that overlap, computed per bin.
* :func:`zip_by_position` -- i-th rows of two ordered inputs paired.
* :func:`subtract_keep_duplicates` -- left rows with no equal right row, duplicates kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import row_index


def _key_condition(left: DataFrame, right: DataFrame, pairs, null_safe: bool) -> Column:
    conds = [
        (left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]) for lk, rk in pairs
    ]
    return reduce(lambda a, b: a & b, conds)


def join_keys(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    null_safe: bool = False,
    matched_flag: str | None = None,
) -> DataFrame:
    """Equi-join on same-named key columns, keys output once.

    ``null_safe`` makes null keys match each other.  ``matched_flag`` adds boolean
    columns ``<flag>_left`` / ``<flag>_right`` telling whether that side had a row,
    which distinguishes a missing partner from a partner whose values are null.
    """
    lt = left.select(*[F.col(c) for c in left.columns], F.lit(True).alias("__l"))
    rt = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns], F.lit(True).alias("__r")
    )
    cond = _key_condition(lt, rt, [(k, f"__r_{k}") for k in on], null_safe)
    joined = lt.join(rt, cond, how)
    keys = [F.coalesce(joined[k], joined[f"__r_{k}"]).alias(k) if how in ("right", "full", "outer") else joined[k] for k in on]
    others = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
    cols = keys + [joined[c] for c in others]
    if matched_flag:
        cols += [
            F.coalesce(joined["__l"], F.lit(False)).alias(f"{matched_flag}_left"),
            F.coalesce(joined["__r"], F.lit(False)).alias(f"{matched_flag}_right"),
        ]
    return joined.select(*cols)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left_values", right_name: str = "right_values", distinct: bool = False) -> DataFrame:
    """For every key on either side, the sorted value lists of both sides.

    Each side is aggregated by key first (partial aggregation, one row per key), so the
    full outer join that follows moves one row per key, not one per input row.  A side
    without the key gives an empty array.  Keys are matched null-safely.
    """
    collect = F.collect_set if distinct else F.collect_list

    def side(df, value, name):
        return df.groupBy(key).agg(F.array_sort(collect(value)).alias(name))

    lg = side(left, left_value, left_name)
    rg = side(right, right_value, right_name).withColumnRenamed(key, "__k")
    joined = lg.join(rg, lg[key].eqNullSafe(rg["__k"]), "full")
    empty = F.array().cast(lg.schema[left_name].dataType)
    empty_r = F.array().cast(rg.schema[right_name].dataType)
    return joined.select(
        F.coalesce(joined[key], joined["__k"]).alias(key),
        F.coalesce(joined[left_name], empty).alias(left_name),
        F.coalesce(joined[right_name], empty_r).alias(right_name),
    )


def explode_bins(ranges: DataFrame, lo: str, hi: str, bin_width: int, bin_col: str = "__bin") -> DataFrame:
    """One row per (interval, bin) for every bin of width ``bin_width`` it touches."""
    return ranges.withColumn(
        bin_col,
        F.explode(F.sequence(F.floor(F.col(lo) / bin_width).cast("long"), F.floor(F.col(hi) / bin_width).cast("long"))),
    )


def range_join(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    bin_width: int = 65536,
    how: str = "inner",
) -> DataFrame:
    """Match each point to every range with ``lo <= point <= hi`` (both inclusive).

    Intervals are exploded into fixed-width bins and joined to the point's bin by
    equality, then filtered by ``between``: an equi-join that Spark can hash or
    sort-merge, where ``between`` alone would plan a nested loop.  A point lies in one
    bin, so each matching pair is produced once.  With ``how='left'`` points without a
    range are kept with null range columns.  Points with a null value never match.

    Adaptive execution broadcasts the binned ranges when their measured size allows it;
    otherwise both sides shuffle on the bin and a hot bin is split.
    """
    binned = explode_bins(ranges, lo, hi, bin_width)
    pts = points.withColumn("__pbin", F.floor(F.col(point_col) / bin_width).cast("long"))
    cond = (pts["__pbin"] == binned["__bin"]) & pts[point_col].between(binned[lo], binned[hi])
    return pts.join(binned, cond, how).drop("__pbin", "__bin")


def find_overlaps(ranges: DataFrame, id_col: str, lo: str, hi: str, bin_width: int = 65536) -> DataFrame:
    """Pairs (id, other_id) of intervals that share at least one point.

    Two overlapping intervals both cover the bin holding the start of their overlap, so
    checking each bin separately finds every overlap.  Within a bin, intervals are
    sorted by start and each is compared with the largest end seen before it.
    """
    from pyspark.sql import Window

    b = explode_bins(ranges.select(id_col, lo, hi), lo, hi, bin_width)
    w = Window.partitionBy("__bin").orderBy(lo, hi, id_col).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct(F.col(hi), F.col(id_col))).over(w)
    flagged = b.withColumn("__prev", prev)
    return (
        flagged.where(F.col("__prev").isNotNull() & (F.col("__prev")[hi] >= F.col(lo)))
        .select(F.col(id_col), F.col("__prev")[id_col].alias(f"other_{id_col}"))
        .distinct()
    )


def join_latest(left: DataFrame, right: DataFrame, keys: tuple[str, str], times: tuple[str, str], order: list[str],
                name: str, chunk: int = 3600) -> DataFrame:
    """Each ``left`` row with the latest ``right`` row of the same key at or before its time.

    ``keys`` and ``times`` (whole numbers) name the columns of the left and the right side.
    Among right rows of one time the greatest in ``order`` counts.  The new column ``name`` is a
    struct of the right time and ``order``, null without a match; left rows with a null key or
    time have none.

    Both sides are sorted together in chunks of ``chunk`` time units of a key, and a chunk
    takes over the latest row of those before it, so neither side is multiplied and a key with
    a large share of the rows is spread over many tasks.
    """
    from pyspark.sql import Window

    row = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    usable = F.col(keys[0]).isNotNull() & F.col(times[0]).isNotNull()
    kind = right.select(F.struct(times[1], *order).alias("s")).schema["s"].dataType
    asked = left.where(usable).select(F.col(keys[0]).alias("k"), F.col(times[0]).alias("t"), row.alias("row"), F.lit(None).cast(kind).alias("seen"))
    seen = right.where(F.col(keys[1]).isNotNull() & F.col(times[1]).isNotNull()).select(
        F.col(keys[1]).alias("k"), F.col(times[1]).alias("t"), F.lit(None).cast(asked.schema["row"].dataType).alias("row"),
        F.struct(times[1], *order).alias("seen"),
    )
    both = asked.union(seen).withColumn("c", F.floor(F.col("t") / chunk))
    so_far = Window.partitionBy("k", "c").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("k").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    here = both.withColumn("here", F.max("seen").over(so_far)).where("row is not null")
    chunks = both.groupBy("k", "c").agg(F.max("seen").alias("top")).select("k", "c", F.max("top").over(earlier).alias("before"))
    found = here.join(chunks, ["k", "c"]).select("row.*", F.coalesce("here", "before").alias(name))
    return found.union(left.where(~usable).select("*", F.lit(None).cast(kind).alias(name)))


def zip_by_position(left: DataFrame, left_order: list, right: DataFrame, right_order: list,
                    right_prefix: str = "r_") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Each side is numbered 0..n-1 by its order columns (see
    :func:`quarry.operators.windows.row_index`), then joined on the number.  Unequal
    lengths raise, as a positional zip is undefined then.
    """
    li = row_index(left, left_order, "__pos")
    ri = row_index(right, right_order, "__pos")
    ri = ri.select([F.col(c).alias(right_prefix + c) if c != "__pos" else F.col(c) for c in ri.columns])
    n, m = left.count(), right.count()
    if n != m:
        raise ValueError(f"zip_by_position: inputs have {n} and {m} rows")
    return li.join(ri, "__pos").orderBy("__pos").drop("__pos")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows equal (null-safely, on every column) to no right row; duplicates kept.

    ``DataFrame.subtract`` de-duplicates and ``exceptAll`` subtracts counts, so this is a
    null-safe left-anti join over all columns.
    """
    r = right.select([F.col(c).alias(f"__r_{c}") for c in right.columns]).distinct()
    cond = _key_condition(left, r, [(c, f"__r_{c}") for c in left.columns], True)
    return left.join(r, cond, "left_anti")
