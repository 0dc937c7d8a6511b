"""Reports on sales, returning buyers and delivery stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions.dates import delivery_columns, parse_ts
from orderlens.operators.caching import cached, fetched
from orderlens.operators.quantiles import exact_medians
from orderlens.operators.relational import SELLER_CUSTOMER_PAIRS_SQL, seller_customer_pairs, ts_sql
from orderlens.sources.tables import Tables

BAND_KM = 100
STAGES = {"approval": ("order_purchase_timestamp", "order_approved_at"),
          "handling": ("order_approved_at", "order_delivered_carrier_date"),
          "transit": ("order_delivered_carrier_date", "order_delivered_customer_date")}


def _month(c: str) -> Column:
    return F.trunc(parse_ts(c), "month")


def _ratio(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0."""
    return F.when(b != 0, a / b)


def monthly_category_sales(t: Tables) -> DataFrame:
    """Sales of each product category and purchase month, their share of the month and their growth
    over the calendar month before.  Repeated lines count once, missing prices as 0."""
    bought = t.shop_orders.select("order_id", _month("order_purchase_timestamp").alias("month")).where("month is not null")
    lines = t.order_items.select("order_id", "order_item_id", "product_id", "price").dropDuplicates(["order_id", "order_item_id"])
    names = t.category_names.groupBy(F.col("product_category_name").alias("category")).agg(F.min("product_category_name_english").alias("category_english"))
    # Distinct orders are counted from one row for each order and category, so no category gathers its lines.
    per_order = (lines.join(bought, "order_id").join(t.products.select("product_id", "product_category_name"), "product_id", "left")
                 .groupBy("month", F.coalesce("product_category_name", F.lit("unknown")).alias("category"), "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("price", F.lit(0.0))).alias("sales")))
    sales = per_order.groupBy("month", "category").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))
    history = Window.partitionBy("category").orderBy("month")
    before = F.when(F.lag("month").over(history) == F.add_months("month", -1), F.lag("sales").over(history))
    return sales.select("*", _ratio(F.col("sales"), F.sum("sales").over(Window.partitionBy("month"))).alias("share"),
                        (_ratio(F.col("sales"), before) - 1).alias("growth")).join(names, "category", "left").select(
        "month", "category", "category_english", "lines", "orders", "sales", "share", "growth")


def buyer_retention(t: Tables) -> DataFrame:
    """Buyers of each monthly cohort who order again, by how their first order was reviewed."""
    reviews = (t.order_reviews.where("review_score is not null").groupBy("order_id")
               .agg(F.when(F.min("review_score") >= 4, "satisfied").otherwise("dissatisfied").alias("review")))
    orders = (t.shop_orders.select("order_id", "customer_id", parse_ts("order_purchase_timestamp").alias("bought")).where("bought is not null")
              .join(t.shoppers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null"), "customer_id")
              .join(reviews, "order_id", "left"))
    first = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("bought", "order_id", F.coalesce("review", F.lit("none")).alias("review"))).alias("first"))
    since = F.months_between(F.trunc("bought", "month"), F.col("cohort_month")).cast("int")
    per_buyer = (orders.join(first, "customer_unique_id")
                 .withColumns({"cohort_month": F.trunc("first.bought", "month"), "first_review": F.col("first.review")})
                 .groupBy("cohort_month", "first_review", since.alias("months_since"), "customer_unique_id").agg(F.count(F.lit(1)).alias("orders")))
    found = per_buyer.groupBy("cohort_month", "first_review", "months_since").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"))
    start = F.sum(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month", "first_review"))
    return found.withColumn("retention", F.col("buyers") / start)


def delivery_stages(t: Tables) -> DataFrame:
    """Hours that delivered orders spend in approval, handling and transit, by purchase month and lateness.

    Times are whole seconds, so a group's percentiles see a limited number of different values."""
    times = sorted({c for pair in STAGES.values() for c in pair} | {"order_estimated_delivery_date"})
    orders = t.shop_orders.select(*[parse_ts(c).alias(c) for c in times])
    hours = {s: F.timestamp_diff("SECOND", F.col(a), F.col(b)) / 3600 for s, (a, b) in STAGES.items()}
    complete = (orders.dropna(subset=[c for c in times if c != "order_estimated_delivery_date"])
                .select(F.trunc("order_purchase_timestamp", "month").alias("purchase_month"), delivery_columns()["is_late_delivery"].alias("is_late_delivery"),
                        F.explode(F.create_map(*[x for s, h in hours.items() for x in (F.lit(s), h)])).alias("stage", "hours")))
    return complete.groupBy("purchase_month", "is_late_delivery", "stage").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"), F.percentile("hours", F.lit(0.5)).alias("median_hours"),
        F.percentile("hours", F.lit(0.9)).alias("p90_hours"))


def freight_by_distance(t: Tables) -> DataFrame:
    """Freight of order lines by distance between seller and buyer, in bands of ``BAND_KM``.  Repeated lines
    count once; lines without a distance, price or freight are left out."""
    costs = t.order_items.select("order_id", "order_item_id", "price", "freight_value").dropDuplicates(["order_id", "order_item_id"])
    items = t.order_items.dropDuplicates(["order_id", "order_item_id"])
    pairs = seller_customer_pairs(items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)
    known = (pairs.select("order_id", "order_item_id", "distance_km").join(costs, ["order_id", "order_item_id"])
             .dropna(subset=["distance_km", "price", "freight_value"])
             .select((F.floor(F.col("distance_km") / BAND_KM) * BAND_KM).cast("int").alias("band_from_km"), "price", "freight_value"))
    with cached(known) as lines:
        medians = [(m["band_from_km"], m["value"]) for m in exact_medians(lines, ["freight_value"], by=["band_from_km"])]
        summed = fetched(lines.groupBy("band_from_km").agg(F.count(F.lit(1)).alias("lines"), F.avg("freight_value").alias("mean_freight"),
                                                           _ratio(F.sum("freight_value"), F.sum("price")).alias("freight_to_price")))
    table = t.spark.createDataFrame(medians, "band_from_km int, median_freight double")
    return summed.join(table, "band_from_km").select("band_from_km", "lines", "mean_freight", "median_freight", "freight_to_price")


MONTHLY_CATEGORY_SALES_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, any_value(product_id) AS product_id, any_value(price) AS price FROM order_items GROUP BY ALL),
s AS (SELECT date_trunc('month', {ts_sql('order_purchase_timestamp')})::DATE AS month, coalesce(product_category_name, 'unknown') AS category,
             count(*) AS lines, count(DISTINCT order_id) AS orders, sum(coalesce(price, 0)) AS sales
      FROM l JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
      WHERE {ts_sql('order_purchase_timestamp')} IS NOT NULL GROUP BY 1, 2)
SELECT s.month, s.category, n.product_category_name_english AS category_english, s.lines, s.orders, s.sales,
       s.sales / nullif(sum(s.sales) OVER (PARTITION BY s.month), 0) AS share, s.sales / nullif(p.sales, 0) - 1 AS growth
FROM s LEFT JOIN s p ON p.category = s.category AND p.month = s.month - INTERVAL 1 MONTH
LEFT JOIN category_names n ON n.product_category_name = s.category"""

BUYER_RETENTION_SQL = f"""
WITH r AS (SELECT order_id, CASE WHEN min(review_score) >= 4 THEN 'satisfied' ELSE 'dissatisfied' END AS review
           FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1),
o AS (SELECT order_id, customer_unique_id AS buyer, {ts_sql('order_purchase_timestamp')} AS bought, coalesce(review, 'none') AS review
      FROM shop_orders JOIN shoppers USING (customer_id) LEFT JOIN r USING (order_id)
      WHERE customer_unique_id IS NOT NULL AND {ts_sql('order_purchase_timestamp')} IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY bought, order_id) AS n FROM o),
g AS (SELECT date_trunc('month', f.bought)::DATE AS cohort_month, f.review AS first_review,
             date_diff('month', f.bought, o.bought)::INTEGER AS months_since, count(DISTINCT o.buyer) AS buyers, count(*) AS orders
      FROM o JOIN f ON f.buyer = o.buyer AND f.n = 1 GROUP BY 1, 2, 3)
SELECT *, buyers / max(buyers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month, first_review) AS retention FROM g"""


FREIGHT_BY_DISTANCE_SQL = f"""
WITH p AS (SELECT order_id, order_item_id, any_value(distance_km) AS distance_km FROM ({SELLER_CUSTOMER_PAIRS_SQL}) GROUP BY ALL),
l AS (SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value FROM order_items GROUP BY ALL)
SELECT (floor(distance_km / {BAND_KM}) * {BAND_KM})::INTEGER AS band_from_km, count(*) AS lines, avg(freight_value) AS mean_freight,
       median(freight_value) AS median_freight, sum(freight_value) / nullif(sum(price), 0) AS freight_to_price
FROM p JOIN l USING (order_id, order_item_id)
WHERE distance_km IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1"""
