"""Confidence intervals of means by drawing from the data with replacement."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 100_000


def _generator(seed: int, key: str | None, block: int) -> np.random.Generator:
    return np.random.default_rng([seed, crc32(repr(key).encode()), block + 1])


def _deal_draws(replicates: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """How many of a group's draws fall into each of its blocks, for every replicate."""

    def deal(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        rows = blocks["rows"].to_numpy()
        draws = _generator(seed, blocks["key"].iloc[0], -1).multinomial(rows.sum(), rows / rows.sum(), replicates)
        return pd.DataFrame({"key": blocks["key"], "block": blocks["block"], "draws": list(draws.T)})

    return deal


def _draw(seed: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The sum of the values drawn from a block, for every replicate."""

    def draw(values: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("value")
        rows, key, block = values["rows"].to_numpy(), dealt["key"].iloc[0], dealt["block"].iloc[0]
        random, shares = _generator(seed, key, int(block)), rows / rows.sum()
        sums = [float(random.multinomial(n, shares) @ values["value"].to_numpy()) for n in dealt["draws"].iloc[0]]
        return pd.DataFrame({"key": key, "replicate": np.arange(len(sums)), "sum": sums})

    return draw


def mean_intervals(df: DataFrame, key: str, value: str, replicates: int = 500, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Per text ``key``: ``n``, ``mean``, and the interval ``low`` to ``high`` of the resampled means.

    Each replicate draws as many values as the group has, with replacement.  Equal values are
    counted first.  Then the draws are dealt to blocks of different values and drawn within each
    block, which has the same distribution as drawing row by row, so a large group is spread
    over many tasks.  Nothing depends on how the input is partitioned.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    values = values.agg(F.count("*").alias("rows")).checkpoint()
    groups = values.groupBy("key").agg(
        F.sum("rows").alias("n"), F.sum(F.col("value") * F.col("rows")).alias("total"), F.count("*").alias("different"))
    sized = groups.select(F.col("key").alias("k"), F.ceil(F.col("different") / BLOCK).alias("blocks"))
    placed = values.join(sized, F.col("key").eqNullSafe(F.col("k"))).select(
        "key", F.pmod(F.xxhash64("value"), "blocks").alias("block"), "value", "rows")
    dealt = placed.groupBy("key", "block").agg(F.sum("rows").alias("rows")).groupBy("key").applyInPandas(
        _deal_draws(replicates, seed), "key string, block long, draws array<long>")
    sums = placed.groupBy("key", "block").cogroup(dealt.groupBy("key", "block")).applyInPandas(
        _draw(seed), "key string, replicate int, sum double")
    edge = (1 - level) / 2
    totals = sums.groupBy("key", "replicate").agg(F.sum("sum").alias("sum"))
    ranges = totals.groupBy(F.col("key").alias("k")).agg(F.percentile("sum", F.array(F.lit(edge), F.lit(1 - edge))).alias("r"))
    return groups.join(ranges, F.col("key").eqNullSafe(F.col("k"))).select(
        F.col("key").alias(key), "n", (F.col("total") / F.col("n")).alias("mean"),
        (F.col("r")[0] / F.col("n")).alias("low"), (F.col("r")[1] / F.col("n")).alias("high"),
    )
