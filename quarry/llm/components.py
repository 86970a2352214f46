"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node that links lead to.

    Every node of a link with two ends appears once; links with a null end are ignored.
    Alternates two steps until nothing changes: each node's larger neighbours are tied to
    its smallest neighbour, then its smaller ones are.  The number of links never grows, and
    each step is a minimum per node (combined before the shuffle) and an equi-join, so a
    node with very many links is not gathered anywhere.  Every round is checkpointed to the
    shared folder.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    links = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    links = links.checkpoint()  # the first round reads the links more than once
    before = None
    while True:
        links = _tie_smaller(_tie_larger(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.union(roots.select("node", "node")).toDF("node", "component")


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("low"))


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").filter("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least).toDF("node", "low").distinct()
