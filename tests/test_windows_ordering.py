"""Window, ordering and sampling operators against straightforward equivalents."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from quarry.operators.windows import (
    group_stats_per_row,
    next_value_chunked,
    quantile_part,
    rank_by_value,
    row_index,
    running_sum_chunked,
)
from quarry.plans.usage import usage_moving_average, usage_order, usage_running_total


def test_row_index_is_consecutive_for_any_partitioning(spark):
    keys = random.Random(3).sample(range(10_000), 500)
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
        got = sorted((r["k"], r["row_index"]) for r in row_index(df, ["k"], buckets=5).collect())
        assert got == [(k, i) for i, k in enumerate(sorted(keys))]


def test_rank_by_value_matches_rank_window(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 1), ("e", 7)], "u string, n long")
    got = {r["u"]: r["rank"] for r in rank_by_value(df, "n").collect()}
    want = {r["u"]: r["r"] for r in df.select("u", F.rank().over(Window.orderBy(F.col("n").desc())).alias("r")).collect()}
    assert got == want == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}


def test_running_sum_chunked_matches_single_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice("pq"), rng.randint(1, 6), rng.choice([None, 1.5, 2.0, -1.0])) for _ in range(200)]
    df = spark.createDataFrame(rows, "p string, d int, v double")
    order = [F.col("d"), F.col("v").asc_nulls_first()]
    got = running_sum_chunked(df, ["p"], "d", order, "v", "rt")
    w = Window.partitionBy("p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("rt", F.coalesce(F.sum("v").over(w), F.lit(0.0)))
    def norm(d):
        return sorted((r["p"], r["d"], r["v"] if r["v"] is not None else -99, round(r["rt"], 9)) for r in d.collect())

    assert norm(got) == norm(want)


def test_next_value_chunked_matches_lead(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["x", "y"]), f"2024-03-0{rng.randint(1, 4)} 0{rng.randint(0, 2)}:00:00",
             rng.choice(["ios", None, "pc"])) for _ in range(150)]
    df = spark.createDataFrame(rows, "k string, t string, v string")
    got = next_value_chunked(df, ["k"], F.substring("t", 1, 10), ["t", "v"], "v", "nv")
    want = df.withColumn("nv", F.lead("v").over(Window.partitionBy("k").orderBy("t", "v")))
    def norm(d):
        return sorted(tuple(str(x) for x in r) for r in d.select("k", "t", "v", "nv").collect())

    assert norm(got) == norm(want)


def test_one_product_on_one_day_is_spread_and_matches_plain_windows(spark):
    rng = random.Random(4)
    rows = [("A", dt.date(2024, 3, 1), rng.choice([None, rng.uniform(-5, 90)])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "product_code string, event_date date, duration double")
    assert df.select(quantile_part(df, "duration")).distinct().count() > 30
    w = Window.partitionBy("product_code").orderBy(*usage_order())
    total = F.coalesce(F.sum("duration").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    mean = F.avg("duration").over(w.rowsBetween(-2, 2))
    for got, want in ((usage_running_total(df), total), (usage_moving_average(df), mean)):
        def norm(d):
            return sorted(tuple(-99 if v is None else round(v, 6) for v in r[2:]) for r in d.collect())

        assert norm(got) == norm(df.withColumn("want", want))


def test_group_stats_per_row_keeps_null_key_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0)], "g int, v double")
    got = sorted((r["g"] or 0, r["v"], r["n"], r["m"]) for r in
                 group_stats_per_row(df, ["g"], {"n": F.count("*"), "m": F.avg("v")}).collect())
    assert got == [(0, 1.0, 2, 2.0), (0, 3.0, 2, 2.0), (1, 5.0, 1, 5.0)]


def test_moving_avg_chunked_matches_single_window(spark):
    from quarry.operators.windows import moving_avg_chunked

    rng = random.Random(21)
    # chunks of one, two and many rows, nulls and repeated values
    rows = [(rng.choice("pq"), rng.choice([1, 2, 2, 3, 5, 5, 5, 8]), rng.choice([None, 1.0, 2.5, -3.0, 4.0]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "p string, d int, v double")
    order = [F.col("d"), F.col("v").asc_nulls_first()]

    def norm(d):
        return sorted((r["p"], r["d"], str(r["v"]), str(None if r["m"] is None else round(r["m"], 9)))
                      for r in d.collect())

    for before, after in ((2, 2), (1, 3), (0, 2), (3, 0)):
        got = moving_avg_chunked(df, ["p"], "d", order, "v", before, after, "m")
        w = Window.partitionBy("p").orderBy(*order).rowsBetween(-before, after)
        want = df.withColumn("m", F.avg("v").over(w))
        assert norm(got) == norm(want), (before, after)


def test_rank_by_value_many_buckets_matches_rank_window(spark):
    rng = random.Random(17)
    rows = [(f"u{i}", rng.choice([rng.randint(1, 50), 7, 7, 7])) for i in range(400)]
    df = spark.createDataFrame(rows, "u string, n long")
    got = {r["u"]: r["rank"] for r in rank_by_value(df, "n", buckets=6).collect()}
    want = {r["u"]: r["r"] for r in df.select("u", F.rank().over(Window.orderBy(F.col("n").desc())).alias("r")).collect()}
    assert got == want


def test_rows_without_a_group_key_stay(spark):
    df = spark.createDataFrame([(None, 1, 1.0), (None, 2, 2.0), ("p", 1, 4.0)], "p string, d int, v double")
    sums = running_sum_chunked(df, ["p"], "d", ["v"], "v", "s").collect()
    assert sorted((r.p or "", r.d, r.s) for r in sums) == [("", 1, 1.0), ("", 2, 3.0), ("p", 1, 4.0)]
    following = next_value_chunked(df, ["p"], F.col("d"), ["d"], "v", "next").collect()
    assert sorted((r.p or "", r.d, r.next) for r in following) == [("", 1, 2.0), ("", 2, None), ("p", 1, None)]
