"""Movies liked by the same users, with one user who likes very many."""

import random
from collections import Counter
from itertools import combinations

from quarry.plans.movies import liked_together, similar_movies


def test_shared_users_with_one_very_active(spark):
    rng = random.Random(3)
    likes = {(0, str(m)) for m in range(600)} | {(u, str(rng.randrange(600))) for u in range(1, 60) for _ in range(12)}
    want = Counter(pair for u in range(60) for pair in combinations(sorted(m for v, m in likes if v == u), 2))
    rows = spark.createDataFrame(sorted(likes), "uid long, movie string")
    for block in (50, 10_000):
        assert {(r.movie, r.other_movie): r.shared for r in liked_together(rows, block).collect()} == want


def test_only_good_ratings_count_and_only_once(spark):
    # Ratings made up for the test.
    rows = [("a", 1, 5), ("a", 1, 4), ("b", 1, 4), ("b", 1, 4), ("c", 1, 3), ("a", 2, 4), ("b", 2, None), ("d", 2, 5), ("e", 3, 5), ("a", None, 5), (None, 1, 5)]
    got = similar_movies(spark.createDataFrame(rows, "movie string, uid long, rate int")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 1), ("a", 2, "d", 1), ("b", 1, "a", 1), ("d", 1, "a", 1)]
    assert similar_movies(spark.createDataFrame([], "movie string, uid long, rate int")).collect() == []


def test_best_pairs_without_pairing_up_the_most_active_users(spark):
    rng = random.Random(5)
    likes = {(0, f"m{m}") for m in range(300)} | {(1, f"m{m}") for m in range(0, 300, 2)}
    likes |= {(u, f"m{int(300 * rng.random() ** 2)}") for u in range(2, 40) for _ in range(8)}
    shared = Counter(pair for u in range(40) for pair in combinations(sorted(m for v, m in likes if v == u), 2))
    others = {}
    for (a, b), n in shared.items():
        others.setdefault(a, []).append((-n, b))
        others.setdefault(b, []).append((-n, a))
    want = {(m, i, b, -n) for m, found in others.items() for i, (n, b) in enumerate(sorted(found)[:5], 1)}
    rows = spark.createDataFrame(sorted(likes), "uid long, movie string")
    pairs = {(r.movie, r.other_movie): r.shared for r in liked_together(rows, 20, 5).collect()}
    assert pairs.items() <= shared.items() and len(pairs) < len(shared) / 5
    ratings = rows.selectExpr("movie", "uid", "5 as rate")
    assert {tuple(r) for r in similar_movies(ratings, block=20).collect()} == want
