"""Join operators on small hand-made tables, including awkward rows."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.joins import (
    cogroup,
    find_overlaps,
    join_keys,
    range_join,
    subtract_keep_duplicates,
    zip_by_position,
)


def test_join_keys_left_right_and_matched_flag(spark):
    a = spark.createDataFrame([(1001, "x"), (1002, None), (1003, "z")], "k int, a string")
    b = spark.createDataFrame([(1001, "p"), (1002, "q"), (1004, "r")], "k int, b string")
    assert join_keys(a, b, ["k"]).count() == 2
    left = {r["k"]: r for r in join_keys(a, b, ["k"], "left", matched_flag="m").collect()}
    assert len(left) == 3 and left[1003]["m_right"] is False and left[1002]["m_right"] is True
    right = join_keys(a, b, ["k"], "right").collect()
    assert sorted(r["k"] for r in right) == [1001, 1002, 1004]


def test_join_keys_null_safe(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, a int")
    b = spark.createDataFrame([(None, 10), (2, 20)], "k int, b int")
    assert join_keys(a, b, ["k"]).count() == 1
    assert join_keys(a, b, ["k"], null_safe=True).count() == 2


def test_cogroup_empty_sides_and_null_key(spark):
    a = spark.createDataFrame([("p1", "x"), ("p1", "y"), ("p2", "x"), (None, "n")], "k string, v string")
    b = spark.createDataFrame([("p1", "s1"), ("p3", "s3"), (None, "m")], "k string, w string")
    got = {r["k"]: (r["left_values"], r["right_values"]) for r in cogroup(a, b, "k", "v", "w").collect()}
    assert got == {"p1": (["x", "y"], ["s1"]), "p2": (["x"], []), "p3": ([], ["s3"]), None: (["n"], ["m"])}


def _brute_range(points, ranges):
    out = []
    for (p,) in points:
        hits = [r for r in ranges if p is not None and r[0] <= p <= r[1]]
        out += [(p, r[2]) for r in hits] or [(p, None)]
    return sorted(out, key=lambda t: (t[0] is None, t[0] or 0, t[1] or ""))


def test_range_join_matches_brute_force(spark):
    # endpoints, a gap, an overlap, bin edges and a range wider than one bin
    ranges = [(0, 9, "a"), (10, 19, "b"), (15, 30, "c"), (65535, 65536, "edge"), (70000, 300000, "wide")]
    points = [(0,), (9,), (10,), (15,), (19,), (31,), (65535,), (65536,), (131072,), (300001,), (None,)]
    r = spark.createDataFrame(ranges, "lo long, hi long, name string")
    p = spark.createDataFrame(points, "x long")
    got = range_join(p, "x", r, "lo", "hi", bin_width=65536, how="left").select("x", "name").collect()
    got = sorted([(g["x"], g["name"]) for g in got], key=lambda t: (t[0] is None, t[0] or 0, t[1] or ""))
    assert got == _brute_range(points, ranges)


def test_range_join_plans_no_nested_loop(spark):
    r = spark.createDataFrame([(0, 9, "a")], "lo long, hi long, name string")
    p = spark.range(100).withColumnRenamed("id", "x")
    plan = range_join(p, "x", r, "lo", "hi")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_find_overlaps(spark):
    r = spark.createDataFrame([(1, 0, 10), (2, 11, 20), (3, 20, 25), (4, 100, 200000)], "id long, lo long, hi long")
    pairs = {tuple(sorted((x["id"], x["other_id"]))) for x in find_overlaps(r, "id", "lo", "hi", 65536).collect()}
    assert pairs == {(2, 3)}


def test_subtract_keeps_left_duplicates_null_safe(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, None), (4, "y")], "k int, v string")
    b = spark.createDataFrame([(2, None), (4, "y"), (4, "y")], "k int, v string")
    got = sorted((r["k"], r["v"]) for r in subtract_keep_duplicates(a, b).collect())
    assert got == [(1, "x"), (1, "x"), (3, None)]


def test_zip_by_position(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id long, v string")
    b = spark.createDataFrame([(30,), (10,), (20,)], "w long")
    got = [(r["id"], r["r_w"]) for r in zip_by_position(a, ["id"], b, ["w"]).collect()]
    assert got == [(1, 10), (2, 20), (3, 30)]
    with pytest.raises(ValueError):
        zip_by_position(a, ["id"], b.where(F.col("w") > 10), ["w"])
