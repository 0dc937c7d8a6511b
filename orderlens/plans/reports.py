"""Exploratory reports over the order tables and the assembled feature rows.

Every report is one or two aggregations; exact medians and quartiles go through the
distributed selection of ``operators.quantiles`` and are joined back as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlens.functions.dates import delivery_columns, parse_ts
from orderlens.operators.caching import cached, fetched
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.relational import PAYMENT_ROLLUP_SQL, payment_rollup, ts_sql
from orderlens.plans import assemble, reviews as rv, transactions as tx
from orderlens.plans.reviews import satisfied
from orderlens.sources.tables import Tables

MEDIAN_FEATURES = ["delivery_days", "delivery_delay_days", "total_price", "total_freight", "items_count"]
CORRELATION_FEATURES = ["delivery_days", "estimated_days", "delivery_delay_days", "total_price", "total_freight",
                        "review_score"]
BOX_FEATURES = ["delivery_days", "avg_seller_distance_km"]


def _from_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- satisfaction by group

def order_lateness(orders: DataFrame) -> DataFrame:
    """Per order: is_late_delivery from strictly parsed timestamps (NULL counts as on time)."""
    parsed = orders.select("order_id", *[parse_ts(c).alias(c) for c in
                                         ["order_purchase_timestamp", "order_delivered_customer_date",
                                          "order_estimated_delivery_date"]])
    return parsed.select("order_id", delivery_columns()["is_late_delivery"].alias("is_late_delivery"))


def late_satisfaction(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of satisfied reviews when delivery was late against on time."""
    r = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    j = r.join(order_lateness(orders), "order_id", "inner")
    return j.groupBy("is_late_delivery").agg(
        F.count("*").alias("reviews"),
        F.bround(F.avg((F.col("review_score") >= 4).cast("double")), 3).alias("satisfaction_rate"))


_LATE_SQL = f"""
SELECT order_id,
  CASE WHEN floor(date_diff('microsecond', {ts_sql('order_purchase_timestamp')}, {ts_sql('order_delivered_customer_date')}) / 86400000000.0)
          - floor(date_diff('microsecond', {ts_sql('order_purchase_timestamp')}, {ts_sql('order_estimated_delivery_date')}) / 86400000000.0) > 0
       THEN 1 ELSE 0 END::INTEGER AS is_late_delivery
FROM shop_orders"""

LATE_SATISFACTION_SQL = f"""
SELECT o.is_late_delivery, count(*) AS reviews,
       round_even(avg((r.review_score >= 4)::DOUBLE), 3) AS satisfaction_rate
FROM order_reviews r JOIN ({_LATE_SQL}) o ON o.order_id = r.order_id
WHERE r.review_score IS NOT NULL GROUP BY o.is_late_delivery
"""


def target_rate(rows: DataFrame, group: str = "is_late_delivery") -> DataFrame:
    """Row count and satisfaction rate (3 decimals, half-even) per observed group value."""
    rows = rows.where(F.col("is_satisfied").isNotNull())
    if group == "is_late_delivery":
        g = F.col("is_late_delivery").cast("string")
    elif group == "price_bin":
        g = None
        for label in ["low", "medium", "high", "premium"]:
            cond = F.col(f"price_bin_{label}") == 1
            g = F.when(cond, label) if g is None else g.when(cond, label)
    else:
        raise ValueError(group)
    return (rows.select(g.alias("group_value"), "is_satisfied").where(F.col("group_value").isNotNull())
            .groupBy("group_value").agg(F.count("*").alias("rows"),
                                        F.bround(F.avg("is_satisfied"), 3).alias("rate")))


def _target_rate_sql() -> str:
    return f"""
SELECT is_late_delivery::VARCHAR AS group_value, count(*) AS rows, round_even(avg(is_satisfied), 3) AS rate
FROM ({assemble.JOINED_FEATURES_SQL}) WHERE is_satisfied IS NOT NULL GROUP BY 1"""


TARGET_RATE_SQL = _target_rate_sql()


# ---------------------------------------------------------------- counts and medians

def value_counts(t: Tables) -> DataFrame:
    """Count and share per value for order status, payment type, review score and class."""
    parts = [
        ("order_status", t.shop_orders.select(F.col("order_status").alias("value"))),
        ("payment_type", t.order_payments.select(F.col("payment_type").alias("value"))),
        ("review_score", t.order_reviews.select(F.col("review_score").cast("string").alias("value"))),
        ("is_satisfied", t.order_reviews.select(satisfied().cast("string").alias("value"))),
    ]
    out = None
    for variant, df in parts:
        c = df.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("n"))
        # the window runs over the distinct values of one categorical column only
        c = c.select(F.lit(variant).alias("variant"), "value", "n",
                     (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
        out = c if out is None else out.unionByName(c)
    return out


VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'order_status' AS variant, order_status AS value FROM shop_orders
  UNION ALL SELECT 'payment_type', payment_type FROM order_payments
  UNION ALL SELECT 'review_score', review_score::VARCHAR FROM order_reviews
  UNION ALL SELECT 'is_satisfied', ((review_score >= 4)::INTEGER)::VARCHAR FROM order_reviews)
SELECT variant, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY variant) AS share
FROM v WHERE value IS NOT NULL GROUP BY variant, value
"""


def _class_medians(rows: DataFrame, columns: list[str]) -> dict:
    med = exact_quantiles(rows.where(F.col("is_satisfied").isNotNull()), columns, [0.5], by=["is_satisfied"])
    out: dict = {}
    for r in med:
        out.setdefault(r["is_satisfied"], {})[r["column"]] = r["value"]
    return out


def group_medians(rows: DataFrame) -> DataFrame:
    """Exact per-class medians: five order features (2 decimals), distance (1 decimal)."""
    spark = rows.sparkSession
    med = _class_medians(rows, MEDIAN_FEATURES + ["avg_seller_distance_km"])
    schema = ("is_satisfied int, " + ", ".join(f"median_{c} double" for c in MEDIAN_FEATURES)
              + ", median_distance_km double")
    data = [(k, *[v.get(c) for c in MEDIAN_FEATURES], v.get("avg_seller_distance_km")) for k, v in med.items()]
    df = _from_rows(spark, data, schema)
    return df.select("is_satisfied", *[F.bround(f"median_{c}", 2).alias(f"median_{c}") for c in MEDIAN_FEATURES],
                     F.bround("median_distance_km", 1).alias("median_distance_km"))


def _group_medians_sql() -> str:
    meds = ", ".join(f"round_even(median({c})::DOUBLE, 2) AS median_{c}" for c in MEDIAN_FEATURES)
    return f"""
SELECT is_satisfied, {meds}, round_even(median(avg_seller_distance_km)::DOUBLE, 1) AS median_distance_km
FROM ({assemble.JOINED_FEATURES_SQL}) WHERE is_satisfied IS NOT NULL GROUP BY is_satisfied"""


GROUP_MEDIANS_SQL = _group_medians_sql()


def group_medians_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-class medians from mergeable sketches: rank error at most n / accuracy."""
    cols = MEDIAN_FEATURES + ["avg_seller_distance_km"]
    names = [f"median_{c}" for c in MEDIAN_FEATURES] + ["median_distance_km"]
    return rows.where(F.col("is_satisfied").isNotNull()).groupBy("is_satisfied").agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(n) for c, n in zip(cols, names)])


def payment_summary(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per dominant payment type: reviewed orders, satisfaction rate, exact medians of the
    order's payment total and instalments; most orders first."""
    spark = payments.sparkSession
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    with cached(payment_rollup(payments).join(scored, "order_id")) as j:
        agg = fetched(j.groupBy("payment_type").agg(F.count("*").alias("orders"),
                                                    F.avg((F.col("review_score") >= 4).cast("double")).alias("satisfaction_rate")))
        med = exact_quantiles(j, ["total_payment_value", "max_installments"], [0.5], by=["payment_type"])
    per: dict = {}
    for r in med:
        per.setdefault(r["payment_type"], {})[r["column"]] = r["value"]
    mdf = _from_rows(spark, [(k, v.get("total_payment_value"), v.get("max_installments")) for k, v in per.items()],
                     "payment_type string, median_payment_value double, median_installments double")
    return (agg.join(mdf, "payment_type", "left")
            .select("payment_type", "orders", "satisfaction_rate", "median_payment_value", "median_installments")
            .orderBy(F.desc("orders"), "payment_type"))


PAYMENT_SUMMARY_SQL = f"""
SELECT p.payment_type, count(*) AS orders, avg((r.review_score >= 4)::DOUBLE) AS satisfaction_rate,
       median(p.total_payment_value)::DOUBLE AS median_payment_value,
       median(p.max_installments)::DOUBLE AS median_installments
FROM ({PAYMENT_ROLLUP_SQL}) p JOIN order_reviews r ON r.order_id = p.order_id
WHERE r.review_score IS NOT NULL GROUP BY p.payment_type
"""


# ---------------------------------------------------------------- profiling

def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share per column (NaN counts as NULL), largest first."""
    types = dict(df.dtypes)
    miss = {c: (F.col(c).isNull() | F.isnan(c)) if types[c] in ("double", "float") else F.col(c).isNull()
            for c in df.columns}
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(m).alias(f"_n{i}") for i, m in enumerate(miss.values())])
    long = agg.select("_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                                                  for i, c in enumerate(df.columns)])))
    return long.select("column_name", "null_count",
                       F.try_divide(F.col("null_count").cast("double"), F.col("_rows")).alias("null_share")).orderBy(
        F.desc("null_count"), "column_name")


def null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, typ in columns:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if typ == "double" else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count, "
                     f"count(*) FILTER (WHERE {cond}) / count(*)::DOUBLE AS null_share FROM {table}")
    return "\nUNION ALL ".join(parts)


def describe(df: DataFrame) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min, linear quartiles, max per numeric
    column."""
    spark = df.sparkSession
    numeric = [c for c, t in df.dtypes if t in ("double", "float", "bigint", "int", "smallint", "tinyint")]
    agg = df.agg(*[e for c in numeric for e in (
        F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
        F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"))])
    q = exact_quantiles(df, numeric, [0.25, 0.5, 0.75])
    qd = {(r["column"], r["prob"]): r["value"] for r in q}
    qdf = _from_rows(spark, [(c, qd.get((c, 0.25)), qd.get((c, 0.5)), qd.get((c, 0.75))) for c in numeric],
                     "column_name string, p25 double, p50 double, p75 double")
    long = agg.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__max").alias("max")) for c in numeric])))
    return long.join(qdf, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_sql(table: str, numeric: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}, 0.25)::DOUBLE AS p25, quantile_cont({c}, 0.5)::DOUBLE AS p50, "
        f"quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max FROM {table}" for c in numeric)


def correlation_matrix(rows: DataFrame, columns: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows; NULL with fewer
    than two rows or zero variance.  One aggregation computes all pairs."""
    exprs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        sx, sy = F.stddev_samp(x), F.stddev_samp(y)
        corr = F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(x, y), sx * sy))
        exprs.append(corr.alias(f"c{i}"))
    agg = rows.agg(*exprs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"c{i}").alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"c{i}").alias("corr")))
    return agg.select(F.inline(F.array(*structs)))


def _correlation_sql() -> str:
    cols = CORRELATION_FEATURES
    parts = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
                f"AND stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
                f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) * stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL)) END AS corr FROM j")
    return f"WITH j AS ({assemble.FINAL_DATASET_SQL})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def histogram(values: DataFrame, variant: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max of column ``v`` (last bin closed), empty bins
    included.  The range is fitted first (one small aggregation) and applied as literals."""
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "variant string, bin int, lower double, upper double, n bigint")
    w = (hi - lo) / bins
    # The division may round a value on an edge down, so the bin's upper edge has the last word.
    near = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)) if w > 0 else F.lit(0)
    near = near + F.when(F.col("v") >= F.lit(lo) + (near + 1) * F.lit(w), 1).otherwise(0) if w > 0 else near
    b = F.least(F.lit(bins - 1), near).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.lit(variant).alias("variant"), "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("n", F.lit(0)).alias("n"))


def histograms(t: Tables) -> DataFrame:
    """Delivery days per order (0 <= d < 200) in 40 bins; message length in 50 bins."""
    o = t.shop_orders.select(*[parse_ts(c).alias(c) for c in ["order_purchase_timestamp", "order_delivered_customer_date",
                                                              "order_estimated_delivery_date"]])
    d = o.select(delivery_columns()["delivery_days"].cast("double").alias("v")).where(
        (F.col("v") >= 0) & (F.col("v") < 200))
    m = t.order_reviews.where(F.col("review_comment_message").isNotNull()).select(
        F.length("review_comment_message").cast("double").alias("v"))
    return histogram(d, "delivery_days", 40).unionByName(histogram(m, "message_chars", 50))


def _hist_sql(values: str, variant: str, bins: int) -> str:
    return f"""(WITH v AS ({values}), s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
  c AS (SELECT CASE WHEN (s.hi - s.lo) / {bins} > 0 THEN least({bins - 1}, floor((v.v - s.lo) / ((s.hi - s.lo) / {bins}))) ELSE 0 END::INTEGER AS bin,
               count(*) AS n FROM v, s GROUP BY 1),
  g AS (SELECT unnest(range(0, {bins}))::INTEGER AS bin, lo, hi FROM s WHERE lo IS NOT NULL)
  SELECT '{variant}' AS variant, g.bin, g.lo + g.bin * ((g.hi - g.lo) / {bins}) AS lower,
         CASE WHEN g.bin = {bins - 1} THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / {bins}) END AS upper,
         coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON c.bin = g.bin)"""


HISTOGRAM_SQL = (_hist_sql(f"SELECT floor(date_diff('microsecond', {ts_sql('order_purchase_timestamp')}, "
                           f"{ts_sql('order_delivered_customer_date')}) / 86400000000.0)::DOUBLE AS v FROM shop_orders "
                           f"WHERE v >= 0 AND v < 200", "delivery_days", 40)
                 + "\nUNION ALL\n"
                 + _hist_sql("SELECT length(review_comment_message)::DOUBLE AS v FROM order_reviews "
                             "WHERE review_comment_message IS NOT NULL", "message_chars", 50))


def box_stats(rows: DataFrame, features: list[str] = BOX_FEATURES) -> DataFrame:
    """Per (feature, class): linear quartiles, whiskers at the furthest points within 1.5 IQR
    and the number of points outside them."""
    spark = rows.sparkSession
    rows = rows.where(F.col("is_satisfied").isNotNull())
    q = exact_quantiles(rows, features, [0.25, 0.5, 0.75], by=["is_satisfied"])
    per: dict = {}
    for r in q:
        per.setdefault((r["column"], r["is_satisfied"]), {})[r["prob"]] = r["value"]
    qdf = _from_rows(spark, [(f, s, v.get(0.25), v.get(0.5), v.get(0.75)) for (f, s), v in per.items()],
                     "feature string, is_satisfied int, q1 double, median double, q3 double")
    long = rows.select("is_satisfied", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features]))).where(
        F.col("v").isNotNull())
    j = long.join(F.broadcast(qdf), ["feature", "is_satisfied"])
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    agg = j.groupBy("feature", "is_satisfied", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"))
    out = j.join(agg, ["feature", "is_satisfied", "q1", "median", "q3"]).groupBy(
        "feature", "is_satisfied", "q1", "median", "q3", "lower_whisker", "upper_whisker").agg(
        F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).alias("outliers"))
    return out


def _box_sql() -> str:
    parts = []
    for f in BOX_FEATURES:
        parts.append(f"""SELECT '{f}' AS feature, is_satisfied, {f}::DOUBLE AS v FROM j
                         WHERE is_satisfied IS NOT NULL AND {f} IS NOT NULL""")
    return f"""
WITH j AS ({assemble.JOINED_FEATURES_SQL}),
l AS ({" UNION ALL ".join(parts)}),
q AS (SELECT feature, is_satisfied, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL),
w AS (SELECT q.*, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM l JOIN q USING (feature, is_satisfied) GROUP BY ALL)
SELECT w.feature, w.is_satisfied, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       count(*) FILTER (WHERE l.v < w.lower_whisker OR l.v > w.upper_whisker) AS outliers
FROM l JOIN w USING (feature, is_satisfied) GROUP BY ALL"""


BOX_STATS_SQL = _box_sql()


def top_k_states(t: Tables, k: int = 15) -> DataFrame:
    """The k most frequent buyer states by rows of the line-grain join (NULL as 'unknown')."""
    j = (t.shop_orders.select("order_id", "customer_id")
         .join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "left")
         .join(t.order_items.select("order_id"), "order_id", "left"))
    counts = j.groupBy(F.coalesce("customer_state", F.lit("unknown")).alias("customer_state")).agg(
        F.count("*").alias("rows"))
    top = counts.orderBy(F.desc("rows"), "customer_state").limit(k)
    # the window sees at most k rows
    return top.select((F.row_number().over(Window.orderBy(F.desc("rows"), "customer_state"))).cast("int").alias("rank"),
                      "customer_state", "rows")


TOP_K_STATES_SQL = """
WITH c AS (SELECT coalesce(s.customer_state, 'unknown') AS customer_state, count(*) AS rows
           FROM shop_orders o LEFT JOIN shoppers s ON s.customer_id = o.customer_id
           LEFT JOIN order_items i ON i.order_id = o.order_id GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY rows DESC, customer_state)::INTEGER AS rank, customer_state, rows FROM c)
WHERE rank <= 15
"""


def impute_median_approx(lines: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> tuple[DataFrame, dict]:
    """Approximate medians (rank error at most n / accuracy, fixed memory per column), by default of
    the imputed transaction columns, in one aggregation."""
    columns = columns or tx.IMPUTED_COLUMNS
    row = lines.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]).first()
    fills = {c: row[c] for c in columns}
    return _from_rows(lines.sparkSession, list(fills.items()), "column_name string, fill_value double"), fills


def _shop_orders_columns() -> list[tuple[str, str]]:
    from orderlens.schemas import SOURCE_SCHEMAS
    return [(f.name, f.dataType.simpleString()) for f in SOURCE_SCHEMAS["shop_orders"].fields]


# DuckDB twins of the default parameterisations (shop_orders profile, order_items summary).
NULL_PROFILE_SQL = null_profile_sql("shop_orders", _shop_orders_columns())
DESCRIBE_SQL = describe_sql("order_items", ["order_item_id", "price", "freight_value"])


# ---------------------------------------------------------------- sellers

def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller: order lines, distinct orders, share of lines whose order was delivered
    late, mean review score of the lines' orders and mean seller-to-buyer distance.

    Every input is reduced to order grain (lateness, mean score) before it meets the
    line-grain table, and the final grouping is a partial aggregation, so the seller holding
    a tenth of all lines costs no more than any other key."""
    from orderlens.operators.relational import seller_customer_pairs
    scores = (t.order_reviews.where(F.col("review_score").isNotNull()).groupBy("order_id")
              .agg(F.avg("review_score").alias("order_score")))
    pairs = seller_customer_pairs(t.order_items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)
    lines = (pairs.select("order_id", "seller_id", "distance_km")
             .join(order_lateness(t.shop_orders), "order_id", "left")
             .join(scores, "order_id", "left"))
    return lines.groupBy("seller_id").agg(
        F.count("*").alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.avg("is_late_delivery").alias("late_share"), F.avg("order_score").alias("mean_review_score"),
        F.avg("distance_km").alias("mean_distance_km"))


def _scorecard_sql() -> str:
    from orderlens.operators.relational import SELLER_CUSTOMER_PAIRS_SQL
    return f"""
WITH s AS (SELECT order_id, avg(review_score) AS order_score FROM order_reviews
           WHERE review_score IS NOT NULL GROUP BY order_id),
l AS (SELECT p.order_id, p.seller_id, p.distance_km, o.is_late_delivery, s.order_score
      FROM ({SELLER_CUSTOMER_PAIRS_SQL}) p LEFT JOIN ({_LATE_SQL}) o ON o.order_id = p.order_id
      LEFT JOIN s ON s.order_id = p.order_id)
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders, avg(is_late_delivery) AS late_share,
       avg(order_score) AS mean_review_score, avg(distance_km) AS mean_distance_km
FROM l GROUP BY seller_id"""


SELLER_SCORECARD_SQL = _scorecard_sql()


# ---------------------------------------------------------------- categories

def category_satisfaction(t: Tables) -> DataFrame:
    """Per product category (English name, else the raw name, else 'unknown'): order lines,
    reviewed lines, mean review score and satisfied share over the lines' reviews.

    Reviews are reduced to one mean score and one satisfied share per order before they meet
    the line-grain table, so a busy category or order never fans out review × line pairs."""
    per_order = (t.order_reviews.where(F.col("review_score").isNotNull()).groupBy("order_id")
                 .agg(F.avg("review_score").alias("score"),
                      F.avg((F.col("review_score") >= 4).cast("double")).alias("sat")))
    cat = F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown"))
    lines = (t.order_items.select("order_id", "product_id")
             .join(t.products.select("product_id", "product_category_name"), "product_id", "left")
             .join(t.category_names, "product_category_name", "left")
             .join(per_order, "order_id", "left"))
    return lines.groupBy(cat.alias("category")).agg(
        F.count("*").alias("lines"), F.count("score").alias("reviewed_lines"),
        F.avg("score").alias("mean_review_score"), F.avg("sat").alias("satisfied_share"))


CATEGORY_SATISFACTION_SQL = """
WITH o AS (SELECT order_id, avg(review_score) AS score, avg((review_score >= 4)::DOUBLE) AS sat
           FROM order_reviews WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category,
       count(*) AS lines, count(o.score) AS reviewed_lines, avg(o.score) AS mean_review_score,
       avg(o.sat) AS satisfied_share
FROM order_items i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
LEFT JOIN o ON o.order_id = i.order_id
GROUP BY 1
"""


# ---------------------------------------------------------------- buyer states

def state_delivery_performance(t: Tables) -> DataFrame:
    """Per buyer state ('unknown' when the buyer is missing): orders, late-delivery share,
    mean delay in days (orders with a known delay) and satisfaction rate over the states'
    scored reviews.  Reviews are reduced to per-order counts before the join."""
    parsed = t.shop_orders.select("order_id", "customer_id", *[parse_ts(c).alias(c) for c in
                                  ["order_purchase_timestamp", "order_delivered_customer_date",
                                   "order_estimated_delivery_date"]])
    d = delivery_columns()
    orders = parsed.select("order_id", "customer_id", d["delivery_delay_days"].alias("delay"),
                           d["is_late_delivery"].alias("late"))
    per_order = (t.order_reviews.where(F.col("review_score").isNotNull()).groupBy("order_id")
                 .agg(F.count("*").alias("n_rev"), F.count_if(F.col("review_score") >= 4).alias("n_sat")))
    j = (orders.join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "left")
         .join(per_order, "order_id", "left"))
    return j.groupBy(F.coalesce("customer_state", F.lit("unknown")).alias("customer_state")).agg(
        F.count("*").alias("orders"), F.avg("late").alias("late_share"), F.avg("delay").alias("mean_delay_days"),
        F.try_divide(F.sum("n_sat").cast("double"), F.sum("n_rev").cast("double")).alias("satisfaction_rate"))


def _state_sql() -> str:
    day = "86400000000.0"
    p, dl, e = (ts_sql("order_purchase_timestamp"), ts_sql("order_delivered_customer_date"),
                ts_sql("order_estimated_delivery_date"))
    return f"""
WITH o AS (SELECT order_id, customer_id,
                  (floor(date_diff('microsecond', {p}, {dl}) / {day})
                   - floor(date_diff('microsecond', {p}, {e}) / {day}))::BIGINT AS delay FROM shop_orders),
r AS (SELECT order_id, count(*) AS n_rev, count(*) FILTER (WHERE review_score >= 4) AS n_sat
      FROM order_reviews WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT coalesce(s.customer_state, 'unknown') AS customer_state, count(*) AS orders,
       avg(CASE WHEN o.delay > 0 THEN 1 ELSE 0 END) AS late_share, avg(o.delay) AS mean_delay_days,
       sum(r.n_sat)::DOUBLE / nullif(sum(r.n_rev), 0)::DOUBLE AS satisfaction_rate
FROM o LEFT JOIN shoppers s ON s.customer_id = o.customer_id LEFT JOIN r ON r.order_id = o.order_id
GROUP BY 1"""


STATE_DELIVERY_PERFORMANCE_SQL = _state_sql()
