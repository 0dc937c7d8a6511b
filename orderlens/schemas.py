"""Declared schemas of the order-domain source tables (no type inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "shoppers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "merchants": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "category_names": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
    "geo_points": _struct(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "increment_rows": _struct(
        ("file_name", S), ("order_id", S), ("order_status", S), ("customer_state", S),
        ("payment_type", S), ("order_purchase_timestamp", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
        ("price", D), ("freight_value", D), ("payment_installments", L),
        ("product_weight_g", D)),
    "score_requests": _struct(
        ("msg_offset", L), ("topic", S), ("topic_partition", I),
        ("msg_timestamp", T.TimestampType()), ("msg_key", S), ("msg_value", S)),
    "request_log": _struct(
        ("request_id", S), ("ts", T.TimestampType()), ("endpoint", S), ("status", S),
        ("status_code", I), ("latency_seconds", D), ("batch_rows", I), ("worker", S)),
}

RAW_TABLES = ["shop_orders", "shoppers", "merchants", "products", "category_names",
              "order_items", "order_payments", "order_reviews", "geo_points"]
