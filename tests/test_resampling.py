"""Resampled intervals of means, against drawing row by row."""

import numpy as np

from quarry.operators import resampling
from quarry.operators.resampling import mean_intervals


def test_intervals_match_drawing_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 40)  # several blocks for the larger groups
    random = np.random.default_rng(3)
    groups = {"a": random.exponential(50, 400), "b": random.normal(0, 9, 30), None: np.array([1.0, 2.0, 2.0, 7.0]), "same": np.full(9, 4.0)}
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("a", None), ("none", None)]
    df = spark.createDataFrame(rows, "product string, duration double")
    got = {r["product"]: r for r in mean_intervals(df, "product", "duration").collect()}
    again = {r["product"]: r for r in mean_intervals(df.repartition(7), "product", "duration").collect()}
    assert got.keys() == groups.keys() == again.keys()
    for key, values in groups.items():
        row = got[key]
        means = values[random.integers(0, len(values), (20_000, len(values)))].mean(1)
        assert row.n == len(values) and np.isclose(row.mean, values.mean())
        assert np.allclose([row.low, row.high], [again[key].low, again[key].high])
        slack = 1e-9
        assert (means <= row.low + slack).mean() >= 0.005 and (means < row.low - slack).mean() <= 0.07
        assert (means >= row.high - slack).mean() >= 0.005 and (means > row.high + slack).mean() <= 0.07
