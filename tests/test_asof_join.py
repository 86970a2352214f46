"""The join of rows with the latest earlier row of another table."""

import random

from quarry.operators.joins import join_latest


def test_latest_earlier_row_matches_a_search_through_all(spark):
    rng = random.Random(5)
    keys, times = ["a", "b", None], [*range(0, 60, 3), None]
    left = [(rng.choice(keys), rng.choice(times), i % 7) for i in range(200)] + [("c", 5, 0)]
    right = [(rng.choice(keys), rng.choice(times), rng.choice("xyz")) for _ in range(40)] + [("a", 1000, "x")]
    got = join_latest(
        spark.createDataFrame(left, "key string, t long, seen int"), spark.createDataFrame(right, "k string, at long, v string"),
        ("key", "k"), ("t", "at"), ["v"], "last", chunk=10,
    )
    want = []
    for key, t, n in left:
        fits = [(at, v) for k, at, v in right if None not in (key, t, at) and k == key and at <= t]
        want.append((key, t, n, max(fits, default=None)))
    assert sorted(map(repr, want)) == sorted(repr((r.key, r.t, r.seen, r.last and tuple(r.last))) for r in got.collect())
