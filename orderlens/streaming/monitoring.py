"""Throughput and latency statistics of a scoring service, from its request log or from the
request stream: per-minute rates, cumulative latency histograms, histogram quantiles, load
reports and running totals.

All functions take a DataFrame and work on batch input; the windowed aggregations also run
on streams (with a watermark to bound state, or in complete mode when late rows must count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlens.operators.quantiles import exact_quantiles

LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
QUANTILES = [0.5, 0.95, 0.99]
REPORT_PERCENTILES = [("p50", 0.5), ("p66", 0.66), ("p75", 0.75), ("p80", 0.8), ("p90", 0.9), ("p95", 0.95),
                      ("p98", 0.98), ("p99", 0.99), ("p999", 0.999), ("p100", 1.0)]


def request_rate(log: DataFrame, window: str = "1 minute", seconds: int = 60) -> DataFrame:
    """Requests and requests per second per tumbling window, endpoint, status and code."""
    return (log.groupBy(F.window("ts", window).alias("w"), "endpoint", "status", "status_code")
            .agg(F.count("*").alias("requests"))
            .select(F.col("w.start").alias("window_start"), "endpoint", "status", "status_code", "requests",
                    (F.col("requests") / F.lit(float(seconds))).alias("rate")))


REQUEST_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 minute, ts) AS window_start, endpoint, status, status_code,
       count(*) AS requests, count(*) / 60.0 AS rate
FROM request_log GROUP BY ALL
"""


def latency_histogram(log: DataFrame, window: str = "1 minute") -> DataFrame:
    """Cumulative bucket counts (<= each bound, then +Inf), sum and count per window and
    status; rows without a latency count in none of the three."""
    lat = F.col("latency_seconds")
    buckets = [F.count_if(lat <= b) for b in LATENCY_BOUNDS] + [F.count(lat)]
    return (log.groupBy(F.window("ts", window).alias("w"), "status")
            .agg(F.array(*buckets).alias("buckets"), F.coalesce(F.sum(lat), F.lit(0.0)).alias("sum"),
                 F.count(lat).alias("count"))
            .select(F.col("w.start").alias("window_start"), "status", "buckets", "sum", "count"))


LATENCY_HISTOGRAM_SQL = f"""
SELECT time_bucket(INTERVAL 1 minute, ts) AS window_start, status,
       [{", ".join(f"count(*) FILTER (WHERE latency_seconds <= {b})" for b in LATENCY_BOUNDS)},
        count(latency_seconds)] AS buckets,
       coalesce(sum(latency_seconds), 0.0) AS sum, count(latency_seconds) AS count
FROM request_log GROUP BY ALL
"""


def histogram_quantile(hist: DataFrame, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Quantiles interpolated linearly inside the bucket holding rank q × count; the +Inf
    bucket answers with the last finite bound; NULL when count is 0."""
    bounds = F.array(*[F.lit(b) for b in LATENCY_BOUNDS + [float("inf")]])
    idx = F.sequence(F.lit(0), F.lit(len(LATENCY_BOUNDS)))

    def q_expr(q: float):
        rank = F.lit(q) * F.col("count")
        # first bucket whose cumulative count reaches the rank
        first = F.filter(idx, lambda i: F.element_at("buckets", i + 1) >= rank)
        i = F.element_at(first, 1)
        upper = F.element_at(bounds, i + 1)
        lower = F.when(i == 0, F.lit(0.0)).otherwise(F.element_at(bounds, i))
        below = F.when(i == 0, F.lit(0)).otherwise(F.element_at("buckets", i))
        in_bucket = F.element_at("buckets", i + 1) - below
        interp = lower + (upper - lower) * F.try_divide(rank - below, in_bucket.cast("double"))
        value = F.when(i == len(LATENCY_BOUNDS), F.lit(LATENCY_BOUNDS[-1])).otherwise(
            F.when(in_bucket > 0, interp).otherwise(upper))
        return F.when(F.col("count") > 0, value)

    return hist.select("window_start", "status",
                       *[q_expr(q).alias(f"p{int(round(q * 100))}") for q in quantiles])


def _hq_sql() -> str:
    b = "[" + ", ".join(str(x) for x in LATENCY_BOUNDS) + "]"
    n = len(LATENCY_BOUNDS)
    parts = []
    for q in QUANTILES:
        rank = f"({q} * count)"
        i = f"list_position(list_transform(buckets, lambda c: c >= {rank}), true)"  # 1-based
        parts.append(f"""CASE WHEN count = 0 THEN NULL WHEN {i} = {n + 1} THEN {LATENCY_BOUNDS[-1]}
          ELSE (CASE WHEN {i} = 1 THEN 0.0 ELSE {b}[{i} - 1] END)
               + ({b}[{i}] - (CASE WHEN {i} = 1 THEN 0.0 ELSE {b}[{i} - 1] END))
                 * ({rank} - (CASE WHEN {i} = 1 THEN 0 ELSE buckets[{i} - 1] END))
                 / (buckets[{i}] - (CASE WHEN {i} = 1 THEN 0 ELSE buckets[{i} - 1] END)) END AS p{int(round(q * 100))}""")
    return f"SELECT window_start, status, {', '.join(parts)} FROM ({LATENCY_HISTOGRAM_SQL})"


HISTOGRAM_QUANTILE_SQL = _hq_sql()


def latency_summary(log: DataFrame) -> DataFrame:
    """Load report per endpoint and 'Aggregated': requests, failures, mean/min/max latency,
    rate over the whole log's time span and nearest-rank percentiles 50 to 100."""
    spark = log.sparkSession
    tagged = log.select("ts", "endpoint", "status", "latency_seconds").withColumn(
        "_all", F.lit("Aggregated"))
    span_us = tagged.agg(F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).first()[0]
    # two grouping levels (endpoint, overall) in one aggregation
    both = tagged.select("ts", "status", "latency_seconds", F.explode(F.array("endpoint", "_all")).alias("endpoint"))
    agg = both.groupBy("endpoint").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == "error").alias("failures"),
        F.avg("latency_seconds").alias("mean"), F.min("latency_seconds").alias("min"),
        F.max("latency_seconds").alias("max"))
    pct = exact_quantiles(both, ["latency_seconds"], [q for _, q in REPORT_PERCENTILES], by=["endpoint"],
                          interpolation="nearest")
    per: dict = {}
    for r in pct:
        per.setdefault(r["endpoint"], {})[r["prob"]] = r["value"]
    pdf = spark.createDataFrame([(e, *[v.get(q) for _, q in REPORT_PERCENTILES]) for e, v in per.items()],
                                "endpoint string, " + ", ".join(f"{n} double" for n, _ in REPORT_PERCENTILES))
    rate = (F.col("requests") / F.lit(span_us / 1e6)) if span_us else F.lit(None).cast("double")
    return agg.join(pdf, "endpoint", "left").select(
        "endpoint", "requests", "failures", "mean", "min", "max", rate.alias("rate"),
        *[n for n, _ in REPORT_PERCENTILES])


def _summary_sql() -> str:
    pcts = ", ".join(f"quantile_disc(latency_seconds, {q}) AS {n}" for n, q in REPORT_PERCENTILES)
    return f"""
WITH s AS (SELECT (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span FROM request_log),
l AS (SELECT endpoint, status, latency_seconds FROM request_log
      UNION ALL SELECT 'Aggregated', status, latency_seconds FROM request_log)
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 'error') AS failures,
       avg(latency_seconds) AS mean, min(latency_seconds) AS min, max(latency_seconds) AS max,
       CASE WHEN any_value(s.span) > 0 THEN count(*) / any_value(s.span) END AS rate, {pcts}
FROM l, s GROUP BY endpoint"""


LATENCY_SUMMARY_SQL = _summary_sql()


def latency_running_totals(log: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per second from the first to the last second of the log (empty seconds included):
    requests, failures and running totals.

    Seconds are grouped into day-long buckets: the cumulative sum runs inside each bucket
    (one window partition per bucket) plus the total of all earlier buckets, so no single
    task sees the whole timeline."""
    spark = log.sparkSession
    sec = F.unix_seconds("ts")
    per_sec = log.groupBy(sec.alias("s")).agg(F.count("*").alias("requests"),
                                               F.count_if(F.col("status") == "error").alias("failures"))
    lo, hi = per_sec.agg(F.min("s"), F.max("s")).first()
    if lo is None:
        return spark.createDataFrame([], "second timestamp, requests bigint, failures bigint, "
                                         "total_requests bigint, total_failures bigint")
    n_buckets = (hi - lo) // bucket_seconds + 1
    grid = spark.range(n_buckets).select(F.col("id").alias("b")).select(
        "b", F.explode(F.sequence(F.lit(lo) + F.col("b") * bucket_seconds,
                                  F.least(F.lit(hi), F.lit(lo) + (F.col("b") + 1) * bucket_seconds - 1))).alias("s"))
    full = grid.join(per_sec, "s", "left").select(
        "b", "s", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("failures", F.lit(0)).alias("failures"))
    totals = full.groupBy("b").agg(F.sum("requests").alias("br"), F.sum("failures").alias("bf"))
    # offsets over the (few) buckets
    wb = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("b", F.coalesce(F.sum("br").over(wb), F.lit(0)).alias("or"),
                            F.coalesce(F.sum("bf").over(wb), F.lit(0)).alias("of"))
    w = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    return full.join(F.broadcast(offsets), "b").select(
        F.timestamp_seconds("s").alias("second"), "requests", "failures",
        (F.sum("requests").over(w) + F.col("or")).alias("total_requests"),
        (F.sum("failures").over(w) + F.col("of")).alias("total_failures"))


LATENCY_RUNNING_TOTALS_SQL = """
WITH c AS (SELECT epoch(date_trunc('second', ts))::BIGINT AS s, count(*) AS requests,
                  count(*) FILTER (WHERE status = 'error') AS failures FROM request_log GROUP BY 1),
g AS (SELECT unnest(range(min(s), max(s) + 1)) AS s FROM c),
f AS (SELECT g.s, coalesce(c.requests, 0) AS requests, coalesce(c.failures, 0) AS failures
      FROM g LEFT JOIN c ON c.s = g.s)
SELECT make_timestamptz(s * 1000000) AS second, requests, failures,
       sum(requests) OVER (ORDER BY s) AS total_requests, sum(failures) OVER (ORDER BY s) AS total_failures
FROM f
"""


def latency_percentiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hourly per-endpoint latency percentiles from mergeable sketches (rank error at most
    n / accuracy), for logs too large for exact ranks."""
    lat = F.col("latency_seconds")
    return (log.where(lat.isNotNull()).groupBy(F.window("ts", "1 hour").alias("w"), "endpoint")
            .agg(F.count("*").alias("n"), F.percentile_approx(lat, QUANTILES, accuracy).alias("p"))
            .select(F.col("w.start").alias("window_start"), "endpoint", "n",
                    *[F.col("p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(QUANTILES)]))


def status_counts(decoded: DataFrame) -> DataFrame:
    """Messages per status (ok messages are the answered ones)."""
    return decoded.groupBy("status").agg(F.count("*").alias("n"))


def scored_rows_rate(decoded: DataFrame, window: str = "1 minute", seconds: int = 60) -> DataFrame:
    """Per window of message time: messages, ok messages, rows scored and rows per second."""
    ok = F.col("status") == "ok"
    return (decoded.groupBy(F.window("msg_timestamp", window).alias("w"))
            .agg(F.count("*").alias("messages"), F.count_if(ok).alias("ok_messages"),
                 F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).cast("bigint").alias("scored_rows"))
            .select(F.col("w.start").alias("window_start"), "messages", "ok_messages", "scored_rows",
                    (F.col("scored_rows") / F.lit(float(seconds))).alias("rows_per_second")))


def run_status_counts(spark: SparkSession, decoded_stream: DataFrame, out_dir: str) -> DataFrame:
    """Maintain the running status counts of a request stream (complete mode; every
    trigger overwrites the table) and return the final counts."""
    path = f"{out_dir}/status_counts"

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    q = (status_counts(decoded_stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{out_dir}/_checkpoint_status").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path)


def _stream_sql():
    from orderlens.streaming.requests import DECODE_REQUESTS_SQL
    status = f"SELECT status, count(*) AS n FROM ({DECODE_REQUESTS_SQL}) GROUP BY status"
    rate = f"""
SELECT time_bucket(INTERVAL 1 minute, r.msg_timestamp) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE d.status = 'ok') AS ok_messages,
       coalesce(sum(d.rows) FILTER (WHERE d.status = 'ok'), 0)::BIGINT AS scored_rows,
       coalesce(sum(d.rows) FILTER (WHERE d.status = 'ok'), 0) / 60.0 AS rows_per_second
FROM ({DECODE_REQUESTS_SQL}) d JOIN score_requests r ON r.msg_offset = d.msg_offset GROUP BY 1"""
    return status, rate


STATUS_COUNTS_SQL, SCORED_ROWS_RATE_SQL = _stream_sql()


def run_log_stream(spark: SparkSession, log_path: str, out_dir: str, statistic=request_rate,
                   fmt: str = "parquet") -> DataFrame:
    """Maintain a windowed statistic (``request_rate`` or ``latency_histogram``) over the
    request log read as a stream, and return its final table.

    Complete mode keeps every window's state, so rows that arrive minutes or hours late still
    count; the state grows with windows × keys, not with requests.  Each trigger overwrites
    the output table, and the checkpoint lets a restarted query continue where it stopped."""
    from orderlens.sources.tables import file_stream
    path = f"{out_dir}/table"

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    q = (statistic(file_stream(spark, log_path, "request_log", fmt)).writeStream.outputMode("complete")
         .foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path)
