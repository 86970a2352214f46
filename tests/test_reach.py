"""Users reached over several days, merged from stored daily results."""

from quarry.plans.reach import add_to_reach, reach_over_days

SCHEMA = "ts string, user_id string, ad_id string"
DAY = 86_400_000


def _exact(rows):
    days = {}
    for ts, user, ad in rows:
        if ts.isdigit():
            days.setdefault((ad, int(ts) // DAY), set()).add(user)
    return {
        (ad, day): len(set().union(*(days.get((ad, d), set()) for d in range(day - 6, day + 1))) - {None})
        for ad, day in days
    }


def test_loads_merge_into_stored_days(spark, tmp_out):
    first = [(str(day * DAY + i), f"user {(day * 37 + i) % 500}", "a") for day in (0, 3, 9) for i in range(300)]
    first += [("5", "", "b"), ("7", None, "c"), ("8", "x", None), ("soon", "x", "a")]
    late = [(str(3 * DAY + i), f"late {i}", "a") for i in range(200)] + [(str(8 * DAY), None, "b"), ("6", "", "b")]
    for rows in (first, late, late):  # the last load is repeated
        add_to_reach(spark.createDataFrame(rows, SCHEMA), "reach_of_test_ads", tmp_out)
    rows = reach_over_days(spark.table("reach_of_test_ads")).collect()
    got = {(r.ad_id, (r.day - r.day.replace(1970, 1, 1)).days): r.users_7d for r in rows}
    want = _exact(first + late)
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, n in want.items():
        assert abs(got[key] - n) <= max(1, n * 0.05) and (got[key] == 0) == (n == 0), (key, got[key], n)
