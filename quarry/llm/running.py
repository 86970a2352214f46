"""Totals over the earlier rows of a group, where one group may hold much of the table."""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How values of a group come together: within a window, and across two parts of the group.
SUM = (F.sum, add)
XOR = (F.bit_xor, Column.bitwiseXOR)


def totals_before(df: DataFrame, group: str, chunk: Column, order: list, **totals: tuple[tuple, Column]) -> DataFrame:
    """``df`` with one column for each of ``totals``: ``name=(SUM or XOR, value)``.

    A row gets the total over the rows of its group that come before it in ``order``, 0 for
    the first.  ``chunk`` must not be null and must never decrease in ``order``: the chunks of
    a group are worked on in parallel, and only their totals meet in one place.
    """
    rows = df.withColumn("__chunk", chunk)
    within = Window.partitionBy(group, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, "__chunk").agg(*[fold(value).alias(f"__{name}") for name, ((fold, _), value) in totals.items()])
    chunks = chunks.select(group, "__chunk", *[F.coalesce(fold(f"__{name}").over(across), F.lit(0)).alias(f"__{name}") for name, ((fold, _), _) in totals.items()])
    rows = rows.withColumns({name: F.coalesce(fold(value).over(within), F.lit(0)) for name, ((fold, _), value) in totals.items()})
    joined = rows.join(chunks, [group, "__chunk"])
    return joined.select(*df.columns, *[join(F.col(f"__{name}"), F.col(name)).alias(name) for name, ((_, join), _) in totals.items()])
