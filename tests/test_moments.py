"""Moments of many columns in one pass, against NumPy."""

import numpy as np

from orderlens.operators.moments import column_moments


def test_moments_by_group_with_filled_and_missing_values(spark):
    rows = [(i % 2, float(i) + 1e6, None if i % 3 else float(i), None) for i in range(100)]
    df = spark.createDataFrame(rows, "label int, a double, b double, c double").repartition(3)
    got = column_moments(df, ["a", "b", "c"], {"a": 1e6, "b": 7.0}, by="label")
    for label in (0, 1):
        own = [r for r in rows if r[0] == label]
        for column, values in (("a", [r[1] for r in own]), ("b", [7.0 if r[2] is None else r[2] for r in own])):
            m = got[label][column]
            assert (m.n, m.low, m.high) == (len(values), min(values), max(values))
            assert np.isclose(m.mean, np.mean(values), rtol=1e-14) and np.isclose(m.squares / m.n, np.var(values), rtol=1e-10)
        assert "c" not in got[label]
