"""The distributed exact quantile engine against NumPy, including skewed ones."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.operators.quantiles import PART_BITS, _cut, exact_quantiles


def _frame(spark):
    return spark.range(20000).select((F.rand(7) * 1000).alias("x"), (F.col("id") % 3).alias("g"),
                                     F.floor(F.rand(8) * 40).alias("y"),
                                     F.when(F.col("id") % 11 == 0, None).otherwise(F.rand(9)).alias("z"))


def test_linear_quantiles_match_numpy(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    for r in exact_quantiles(df, ["x", "y", "z"], [0.25, 0.5, 0.75, 0.99], by=["g"]):
        vals = pdf[pdf.g == r["g"]][r["column"]].dropna().values
        assert abs(np.quantile(vals, r["prob"]) - r["value"]) < 1e-9


def test_skewed_values_with_extreme_outliers(spark):
    x = F.when(F.col("id") % 1000 == 0, F.lit(1e300) * (F.rand(1) - 0.5)).when(F.col("id") % 3 == 0, 7.0).otherwise(F.exp(F.randn(2) * 5))
    df = spark.range(120_000).select(x.alias("x")).cache()
    values = df.toPandas()["x"].values
    for r in exact_quantiles(df, ["x"], [0.001, 0.2, 0.5, 0.6667, 0.999]):
        assert np.isclose(np.quantile(values, r["prob"]), r["value"], rtol=1e-12)


def test_nearest_rank_quantiles(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    for r in exact_quantiles(df, ["x", "y"], [0.5, 0.95, 0.999, 1.0], by=["g"], interpolation="nearest"):
        vals = np.sort(pdf[pdf.g == r["g"]][r["column"]].values)
        assert vals[max(1, math.ceil(r["prob"] * len(vals))) - 1] == r["value"]


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (1.0, None)], "a double, b double")
    got = {r["column"]: r["value"] for r in exact_quantiles(df, ["a", "b"], [0.5])}
    assert got == {"a": 1.0}


def test_tasks_pass_on_counts_and_not_values():
    values = np.random.default_rng(1).normal(size=200_000)
    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(values), np.int32)), pa.array(values)], names=["group", "value_0"])
    found = pa.Table.from_batches(_cut([(0, 0, -math.inf, math.inf)])(iter([batch])))
    assert found.num_rows <= 2 ** PART_BITS and sum(found["n"].to_pylist()) == len(values)


def test_groups_without_a_key_have_quantiles_too(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", -0.0), ("a", -5.0), ("a", float("nan"))], "g string, x double")
    assert {r["g"]: r["value"] for r in exact_quantiles(df, ["x"], [0.5], by=["g"], interpolation="nearest")} == {None: 1.0, "a": -5.0}
