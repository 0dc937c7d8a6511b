"""Joins and rollups over the order star schema.

Join strategy: order-grain and line-grain tables are joined on their keys with the
planner's choice of algorithm.  Adaptive execution turns a join into a broadcast only
after the small side has been materialised and measured (``autoBroadcastJoinThreshold``),
so lookup tables such as zip centroids, sellers or category names are broadcast when they
are small and shuffled when they are not; skew-join splitting covers hot sellers and
products.  Aggregations are written before joins wherever the lookup data is many rows
per key (payments, geolocation points).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.functions.dates import parse_ts
from orderlens.functions.geo import haversine_km


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed payment value, largest instalment count and the type of the single
    largest payment (ties: type ascending).  One aggregation, no join back."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.min_by("payment_type", F.struct((-F.col("payment_value")).alias("v"),
                                          F.col("payment_type").alias("t"))).alias("payment_type"),
    )


PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       sum(payment_value) AS total_payment_value,
       max(payment_installments) AS max_installments,
       arg_min(payment_type, (-payment_value, payment_type)) AS payment_type
FROM order_payments GROUP BY order_id
"""


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix; every point counts, repeats included."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.count("*").alias("n_points"))


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS n_points
FROM geo_points GROUP BY 1
"""


def geocode(df: DataFrame, zip_col: str, centroids: DataFrame, prefix: str) -> DataFrame:
    """Attach <prefix>_lat/<prefix>_lng of the zip's centroid (NULL when unmatched)."""
    c = centroids.select(F.col("zip_code_prefix").alias(zip_col),
                         F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))
    return df.join(c, zip_col, "left")


def seller_customer_pairs(items: DataFrame, orders: DataFrame, shoppers: DataFrame,
                          merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """Order lines with seller and buyer centroid coordinates and their haversine distance."""
    cent = zip_centroids(geo)
    sellers = geocode(merchants.select("seller_id", "seller_zip_code_prefix"),
                      "seller_zip_code_prefix", cent, "seller").drop("seller_zip_code_prefix")
    buyers = geocode(shoppers.select("customer_id", "customer_zip_code_prefix"),
                     "customer_zip_code_prefix", cent, "customer").drop("customer_zip_code_prefix")
    lines = (items.select("order_id", "order_item_id", "seller_id")
             .join(orders.select("order_id", "customer_id"), "order_id", "left")
             .join(sellers, "seller_id", "left")
             .join(buyers, "customer_id", "left"))
    return lines.select(
        "order_id", "order_item_id", "seller_id", "customer_id", "seller_lat", "seller_lng",
        "customer_lat", "customer_lng",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance_km"))


def order_distance(items: DataFrame, orders: DataFrame, shoppers: DataFrame,
                   merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """Mean seller-to-buyer distance per order over its lines (NULL when no line has both)."""
    pairs = seller_customer_pairs(items, orders, shoppers, merchants, geo)
    return pairs.groupBy("order_id").agg(F.avg("distance_km").alias("avg_seller_distance_km"))


_HAVERSINE_SQL = """
CASE WHEN s.lat IS NOT NULL AND s.lng IS NOT NULL AND c.lat IS NOT NULL AND c.lng IS NOT NULL
     AND NOT isnan(s.lat) AND NOT isnan(s.lng) AND NOT isnan(c.lat) AND NOT isnan(c.lng) THEN
  2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(c.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2))))
END"""

SELLER_CUSTOMER_PAIRS_SQL = f"""
WITH cent AS ({ZIP_CENTROIDS_SQL})
SELECT i.order_id, i.order_item_id, i.seller_id, o.customer_id,
       s.lat AS seller_lat, s.lng AS seller_lng, c.lat AS customer_lat, c.lng AS customer_lng,
       {_HAVERSINE_SQL} AS distance_km
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN merchants m ON m.seller_id = i.seller_id
LEFT JOIN cent s ON s.zip_code_prefix = m.seller_zip_code_prefix
LEFT JOIN shoppers b ON b.customer_id = o.customer_id
LEFT JOIN cent c ON c.zip_code_prefix = b.customer_zip_code_prefix
"""

ORDER_DISTANCE_SQL = f"""
SELECT order_id, avg(distance_km) AS avg_seller_distance_km
FROM ({SELLER_CUSTOMER_PAIRS_SQL}) GROUP BY order_id
"""


def enrich_orders(orders: DataFrame, shoppers: DataFrame, items: DataFrame, products: DataFrame,
                  categories: DataFrame | None, payments: DataFrame) -> DataFrame:
    """Orders left-joined to buyers, lines, products, category names and payment rollups;
    one row per (order, line), lineless orders kept with NULL line columns."""
    df = (orders.join(shoppers, "customer_id", "left")
          .join(items, "order_id", "left")
          .join(products, "product_id", "left"))
    if categories is not None:
        df = df.join(categories, "product_category_name", "left")
    df = df.join(payment_rollup(payments), "order_id", "left")
    return df


ENRICH_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "product_category_name", "product_name_lenght", "product_description_lenght",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_category_name_english", "total_payment_value",
    "max_installments", "payment_type"]

ENRICH_ORDERS_SQL = f"""
WITH pay AS ({PAYMENT_ROLLUP_SQL})
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm, c.product_category_name_english, pay.total_payment_value,
       pay.max_installments, pay.payment_type
FROM shop_orders o
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
LEFT JOIN pay ON pay.order_id = o.order_id
"""


def enrich_items(items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines with order status, parsed purchase time, product category and its English
    name; orders without lines do not appear."""
    o = orders.select("order_id", "order_status", parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"))
    p = products.select("product_id", "product_category_name")
    return (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
            .join(o, "order_id", "left").join(p, "product_id", "left")
            .join(categories, "product_category_name", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                    "order_status", "order_purchase_timestamp", "product_category_name",
                    "product_category_name_english"))


def ts_sql(col: str) -> str:
    """DuckDB twin of ``parse_ts``."""
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


ENRICH_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.order_status, {ts_sql('o.order_purchase_timestamp')} AS order_purchase_timestamp,
       p.product_category_name, c.product_category_name_english
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
"""


def basket_summary(items: DataFrame) -> DataFrame:
    """Per order: highest line number, summed price and freight, mean price."""
    return items.groupBy("order_id").agg(
        F.max("order_item_id").alias("items"), F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"), F.avg("price").alias("mean_price"))


BASKET_SUMMARY_SQL = """
SELECT order_id, max(order_item_id) AS items, sum(price) AS total_price,
       sum(freight_value) AS total_freight, avg(price) AS mean_price
FROM order_items GROUP BY order_id
"""
