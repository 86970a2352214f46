"""Aggregation operators: small known answers and partition independence."""

from pyspark.sql import functions as F

from quarry.operators.aggregates import (
    aggregate_seeded,
    arg_extrema,
    concat_by_key,
    count_by_value,
    describe_column,
    frequency_map,
    mean_by_key,
    repeat_list_by_key,
    salted_count,
    seeded_sum_by_key,
    share_of_total,
    two_level_agg,
)


def test_aggregate_seeded_with_and_without_subgroups(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)], "v int, g int")
    assert aggregate_seeded(df, "v", 5).first()[0] == 20
    assert aggregate_seeded(df, "v", 5, subgroup="g").first()[0] == 25


def test_mean_by_key_exact_and_truncated(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    exact = {r["k"]: r["mean"] for r in mean_by_key(df, ["k"], "v").collect()}
    trunc = {r["k"]: r["mean"] for r in mean_by_key(df, ["k"], "v", truncate=True).collect()}
    assert exact == {"a": 1.5, "b": 5.0} and trunc == {"a": 1, "b": 5}


def test_two_level_agg_sum_of_subgroup_maxima(spark):
    df = spark.createDataFrame([("q", 1, 3), ("q", 1, 2), ("q", 2, 3), ("w", 1, 5)], "k string, s int, v int")
    got = {r["k"]: r["result"] for r in two_level_agg(df, ["k"], ["s"], F.col("v")).collect()}
    assert got == {"q": 6, "w": 5}


def test_seeded_sum_by_key(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 3, 2)], "k string, v int, s int")
    got = {r["k"]: r["result"] for r in seeded_sum_by_key(df, ["k"], "v", 1, subgroup="s").collect()}
    assert got == {"a": 5, "b": 4}


def test_concat_by_key_ordered(spark):
    df = spark.createDataFrame([("r", "b", 2), ("r", "a", 1), ("s", "c", 1)], "k string, v string, o int")
    got = {r["k"]: r["joined"] for r in concat_by_key(df, ["k"], "v", ["o"], "|").collect()}
    assert got == {"r": "a|b", "s": "c"}


def test_salted_count_equals_plain_count_at_any_partitioning(spark):
    rows = [("hot",)] * 500 + [("cold",)] * 7 + [(None,)] * 3
    for parts in (1, 2, 7):
        df = spark.createDataFrame(rows, "k string").repartition(parts)
        got = {r["k"]: r["count"] for r in salted_count(df, ["k"], salts=4).collect()}
        assert got == {"hot": 500, "cold": 7, None: 3}


def test_count_by_value_nulls_group_together(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    got = sorted((r["a"], r["b"], r["occurrences"]) for r in count_by_value(df).collect())
    assert got == [(1, None, 2), (2, "x", 1)]


def test_arg_extrema_earliest_date_on_ties(spark):
    df = spark.createDataFrame(
        [("p", "2024-03-02", 9.0), ("p", "2024-03-01", 9.0), ("p", "2024-03-05", 1.0), ("p", "2024-03-03", None)],
        "k string, d string, v double",
    ).withColumn("d", F.to_date("d"))
    r = arg_extrema(df, ["k"], "v", "d").first()
    assert (r["max_v"], str(r["max_d"]), r["min_v"], str(r["min_d"])) == (9.0, "2024-03-01", 1.0, "2024-03-05")


def test_describe_column(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "v double")
    got = {r["statistic"]: r["value"] for r in describe_column(df, "v").collect()}
    assert got["count"] == 2.0 and got["mean"] == 2.0 and abs(got["stddev"] - 2 ** 0.5) < 1e-12
    one = {r["statistic"]: r["value"] for r in describe_column(df.limit(1), "v").collect()}
    assert one["stddev"] is None


def test_share_of_total_null_when_empty(spark):
    df = spark.createDataFrame([], "m string")
    r = share_of_total(df, F.col("m") == "y", F.col("m")).first()
    assert (r["matching"], r["total"], r["share"]) == (0, 0, None)


def test_frequency_map_and_repeat_lists(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, None)], "u int, t string")
    maps = {r["u"]: r["counts"] for r in frequency_map(df, ["u"], "t").collect()}
    assert maps == {1: {"a": 2}, 2: {}}
    lists = {r["u"]: r["items"] for r in repeat_list_by_key(df, ["u"], "t", "items").collect()}
    assert lists == {1: [None, "a", "a"], 2: [None]}


def test_merged_frequency_maps_equal_one_pass_over_all_days(spark):
    from quarry.operators.aggregates import frequency_map, merge_frequency_maps

    rows = [(1, "a", "u"), (1, "a", "u"), (1, None, "v"), (2, "a", "u"), (2, "b", "u"), (2, None, "w"), (3, "c", None), (3, "b", "v")]
    df = spark.createDataFrame(rows, "day int, item string, user string")
    daily = frequency_map(df, ["day", "user"], "item")
    merged = {r.user: r.counts for r in merge_frequency_maps(daily, ["user"]).collect()}
    assert merged == {r.user: r.counts for r in frequency_map(df, ["user"], "item").collect()}
    assert merged == {"u": {"a": 3, "b": 1}, "v": {"b": 1}, "w": {}, None: {"c": 1}}
