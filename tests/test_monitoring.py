"""Request-log statistics on small hand-made logs."""

import datetime as dt

from orderlens.streaming import monitoring as mon

T0 = dt.datetime(2023, 9, 18, 0, 0, 0)


def _log(spark, rows):
    # made-up request log rows for the test: (seconds after T0, endpoint, status, latency)
    data = [(f"r{i}", T0 + dt.timedelta(seconds=s), ep, st, 200 if st == "ok" else 500, lat, 1, "w1")
            for i, (s, ep, st, lat) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id string, ts timestamp, endpoint string, status string, "
                                       "status_code int, latency_seconds double, batch_rows int, worker string")


def test_histogram_and_quantiles(spark):
    log = _log(spark, [(1, "/predict", "ok", 0.001), (2, "/predict", "ok", 0.02), (3, "/predict", "ok", 0.02),
                       (4, "/predict", "ok", 20.0), (70, "/predict", "error", None)])
    hist = {r["window_start"].minute: r for r in mon.latency_histogram(log).collect()}
    assert hist[0]["buckets"][:3] == [1, 1, 3] and hist[0]["buckets"][-1] == 4 and hist[0]["count"] == 4
    assert hist[1]["count"] == 0 and hist[1]["sum"] == 0.0
    q = {r["window_start"].minute: r for r in mon.histogram_quantile(mon.latency_histogram(log)).collect()}
    assert abs(q[0]["p50"] - 0.0175) < 1e-12 and q[0]["p99"] == 10.0
    assert q[1]["p50"] is None


def test_summary_nearest_rank_and_rate(spark):
    log = _log(spark, [(0, "/a", "ok", 1.0), (10, "/a", "ok", 2.0), (20, "/b", "error", 3.0), (40, "/b", "ok", 4.0)])
    rows = {r["endpoint"]: r for r in mon.latency_summary(log).collect()}
    agg = rows["Aggregated"]
    assert (agg["requests"], agg["failures"], agg["p50"], agg["p75"], agg["p100"]) == (4, 1, 2.0, 3.0, 4.0)
    assert agg["rate"] == 4 / 40.0 and rows["/a"]["requests"] == 2


def test_running_totals_include_empty_seconds(spark):
    log = _log(spark, [(0, "/a", "ok", 0.1), (0, "/a", "error", 0.2), (3, "/a", "ok", 0.1)])
    rows = mon.latency_running_totals(log).orderBy("second").collect()
    assert [r["requests"] for r in rows] == [2, 0, 0, 1]
    assert [r["total_requests"] for r in rows] == [2, 2, 2, 3] and rows[-1]["total_failures"] == 1
