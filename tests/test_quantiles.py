"""Quantiles of several columns at once against NumPy."""

import numpy as np
import pytest

from surveycal.functions.quantiles import quantiles, value_counts
from surveycal.operators.checks import column_profile


def test_quantiles_and_profiles_equal_numpy(spark):
    rng = np.random.default_rng(4)
    # Many ties, a skewed column with nulls, one value, and no value at all.
    rows = [(int(rng.integers(5)), None if i % 7 == 0 else float(rng.lognormal()), 3, None) for i in range(3_001)]
    df = spark.createDataFrame(rows, "ties int, skewed double, one long, empty double").repartition(5)
    names = ["ties", "skewed", "one", "empty"]
    values = {c: np.array([r[i] for r in rows if r[i] is not None], dtype=float) for i, c in enumerate(names)}
    percents = (0, 1, 25, 50, 99, 100)
    got = quantiles(value_counts(df, names), percents)
    assert got == {c: pytest.approx(np.percentile(v, percents).tolist()) for c, v in values.items() if len(v)}
    for r in column_profile(df, names).collect():
        v = values[r["column_name"]]
        assert r["nulls"] == len(rows) - len(v)
        found = [r[c] for c in ("min", "q1", "median", "mean", "q3", "max")]
        assert found == ([None] * 6 if not len(v) else pytest.approx([v.min(), *np.percentile(v, (25, 50)), v.mean(), np.percentile(v, 75), v.max()]))


def test_profile_of_an_empty_table(spark):
    [row] = column_profile(spark.createDataFrame([], "a int"), ["a"]).collect()
    assert tuple(row) == ("a", None, None, None, None, None, None, 0)
