"""Sketch-based medians stay within their rank-error bound of the exact ranks."""

import os

import numpy as np
from pyspark.sql import functions as F

from oracle import assert_same
from orderlens import jobs
from orderlens.plans import reports, transactions
from orderlens.sources.tables import Tables
from orderlens.streaming import monitoring


def _rank_ok(values: np.ndarray, m: float, tol: float) -> bool:
    v = np.sort(values[~np.isnan(values)])
    n = len(v)
    lo, hi = np.searchsorted(v, m, "left"), np.searchsorted(v, m, "right")
    target = (n - 1) / 2
    return m in v and (lo - tol * n <= target <= hi - 1 + tol * n)


def test_impute_median_approx_within_rank_bound(spark, sf001):
    fills = {r["column_name"]: r["fill_value"] for r in jobs.impute_median_approx(spark, sf001).collect()}
    lines = transactions.order_lines(Tables(spark, sf001)).select(
        *[F.col(c).cast("double") for c in transactions.IMPUTED_COLUMNS]).toPandas()
    derived = jobs.transaction_features(spark, sf001).select("is_late_delivery", "freight_ratio", *transactions.PRICE_BIN_COLUMNS).toPandas()
    assert set(fills) == {*lines.columns, *derived.columns}
    for c, m in fills.items():
        assert _rank_ok((lines if c in lines else derived)[c].to_numpy(dtype=float), m, 0.001), c


def test_group_medians_approx_within_rank_bound(spark, sf001):
    got = {r["is_satisfied"]: r for r in jobs.group_medians_approx(spark, sf001).collect()}
    rows = jobs.dataset_rows(spark, sf001, filled=False).toPandas()
    for label, r in got.items():
        part = rows[rows.is_satisfied == label]
        for c in reports.MEDIAN_FEATURES:
            assert _rank_ok(part[c].to_numpy(dtype=float), r[f"median_{c}"], 0.001), c
        assert _rank_ok(part["avg_seller_distance_km"].to_numpy(dtype=float), r["median_distance_km"], 0.001)


def test_running_totals_match_sql_on_small_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(jobs.latency_running_totals(spark, root), monitoring.LATENCY_RUNNING_TOTALS_SQL, root)
