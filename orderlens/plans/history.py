"""What was known about sellers when an order was placed.

Model features must not look ahead, so every figure counts only what had happened before the purchase.
Orders, deliveries and reviews become dated events of their seller; running totals over them, read at each
purchase, give the track record.  A busy seller's events are split by week: the running totals of one week
start from the sums of the weeks before, so no task holds a seller's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions.dates import delivery_columns, parse_ts
from orderlens.operators.relational import ts_sql
from orderlens.sources.tables import Tables

BLOCK_MICROS = 7 * 86_400_000_000
TOTALS = ["earlier_orders", "delivered_orders", "late_orders", "reviews", "scores"]


def _running_totals(events: DataFrame) -> DataFrame:
    """Sums of ``TOTALS`` over each seller's events strictly before every event."""
    block = F.floor(F.col("at") / BLOCK_MICROS)
    events = events.withColumn("block", block)
    weeks = events.groupBy("seller_id", "block").agg(*[F.sum(c).alias(c) for c in TOTALS])
    before = Window.partitionBy("seller_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = weeks.select("seller_id", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"start_{c}") for c in TOTALS])
    inside = Window.partitionBy("seller_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = events.select("seller_id", "block", "order_id", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(c) for c in TOTALS])
    asked = summed.where("order_id is not null")
    return asked.join(starts, ["seller_id", "block"]).select("seller_id", "order_id", *[(F.col(c) + F.col(f"start_{c}")).alias(c) for c in TOTALS])


def seller_history_features(t: Tables) -> DataFrame:
    """For each order and seller: the seller's earlier orders, those delivered and the share of them late, and
    the reviews answered by then with their mean score.  All NULL without a purchase time."""
    times = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = t.shop_orders.select("order_id", *[parse_ts(c).alias(c) for c in times]).select(
        "order_id", F.col(times[0]).alias("bought"), F.col(times[1]).alias("delivered"), delivery_columns()["is_late_delivery"].alias("late"))
    sold = t.order_items.select("order_id", "seller_id").distinct().join(orders, "order_id", "left")
    answered = t.order_reviews.where("review_score is not null").select(
        "order_id", "review_id", "review_score", parse_ts("review_answer_timestamp").alias("answered")).dropDuplicates(["order_id", "review_id"])

    def event(at: Column, order_id: Column = F.lit(None), **counts: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), at)
        return F.struct(micros.alias("at"), order_id.cast("string").alias("order_id"), *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in TOTALS])

    one = F.lit(1)
    bought = event(F.col("bought"), F.col("order_id"), earlier_orders=one)
    delivered = event(F.greatest("bought", "delivered"), delivered_orders=one, late_orders=F.col("late"))
    known = sold.where("bought is not null")
    of_orders = known.select("seller_id", F.inline(F.filter(F.array(bought, F.when(F.col("delivered").isNotNull(), delivered)), lambda e: e.isNotNull())))
    reviewed = known.join(answered.where("answered is not null"), "order_id").select(
        "seller_id", F.inline(F.array(event(F.greatest("bought", "answered"), reviews=one, scores=F.col("review_score")))))
    totals = _running_totals(of_orders.unionByName(reviewed))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return sold.select("order_id", "seller_id").join(totals, ["order_id", "seller_id"], "left").select(
        "order_id", "seller_id", "earlier_orders", "delivered_orders", share("late_orders", "delivered_orders").alias("late_share"),
        "reviews", share("scores", "reviews").alias("mean_score"))


SELLER_HISTORY_FEATURES_SQL = f"""
WITH o AS (SELECT order_id, {ts_sql('order_purchase_timestamp')} AS p, {ts_sql('order_delivered_customer_date')} AS d,
                  {ts_sql('order_estimated_delivery_date')} AS e FROM shop_orders),
s AS (SELECT DISTINCT i.order_id, i.seller_id, p, d,
             coalesce(floor(date_diff('microsecond', p, d) / 86400000000.0) > floor(date_diff('microsecond', p, e) / 86400000000.0), false)::INTEGER AS late
      FROM order_items i LEFT JOIN o USING (order_id)),
r AS (SELECT DISTINCT order_id, review_id, review_score, {ts_sql('review_answer_timestamp')} AS a FROM order_reviews WHERE review_score IS NOT NULL),
h AS (SELECT s.order_id, s.seller_id, count(b.order_id) AS earlier_orders, count(*) FILTER (b.d < s.p) AS delivered_orders,
             avg(b.late) FILTER (b.d < s.p) AS late_share
      FROM s LEFT JOIN s b ON b.seller_id = s.seller_id AND b.p < s.p GROUP BY ALL),
v AS (SELECT s.order_id, s.seller_id, count(*) AS reviews, avg(review_score) AS mean_score
      FROM s JOIN s b ON b.seller_id = s.seller_id AND b.p < s.p JOIN r ON r.order_id = b.order_id AND r.a < s.p GROUP BY ALL)
SELECT s.order_id, s.seller_id, CASE WHEN p IS NOT NULL THEN earlier_orders END AS earlier_orders,
       CASE WHEN p IS NOT NULL THEN delivered_orders END AS delivered_orders, late_share,
       CASE WHEN p IS NOT NULL THEN coalesce(reviews, 0) END AS reviews, mean_score
FROM s LEFT JOIN h USING (order_id, seller_id) LEFT JOIN v USING (order_id, seller_id)"""
