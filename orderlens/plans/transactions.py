"""Line-grain transaction features: orders joined to buyers, lines, products and payment
rollups, with parsed dates, median imputation, capped states, price bins and level flags.

The fitted state (medians, top states, one-hot levels) is small and JSON-serialisable; it
is saved beside the staging table so increments are transformed with exactly the state of
the initial build.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions.dates import calendar_columns, delivery_columns, parse_ts
from orderlens.operators.caching import cached
from orderlens.operators.cleaning import (cap_categories, fit_level_counts, fit_medians, impute_values,
                                          level_flags, price_bin_flags, top_values)
from orderlens.operators.relational import PAYMENT_ROLLUP_SQL, payment_rollup, ts_sql
from orderlens.sources.tables import Tables

PRODUCT_ATTRIBUTES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
                      "product_photos_qty", "product_name_lenght", "product_description_lenght"]
DAY_COLUMNS = ["delivery_days", "estimated_days", "delivery_delay_days"]
CALENDAR_COLUMNS = ["purchase_dayofweek", "purchase_month", "purchase_hour"]
IMPUTED_COLUMNS = (["order_item_id"] + CALENDAR_COLUMNS + ["price", "freight_value"] + PRODUCT_ATTRIBUTES
                   + ["total_payment_value", "max_installments"])
STRING_COLUMNS = ["customer_id", "product_id", "order_status", "customer_state", "payment_type"]
LEVEL_COLUMNS = ["order_status", "customer_state", "payment_type"]
TOP_STATES = 15
PRICE_BIN_COLUMNS = ["price_bin_low", "price_bin_medium", "price_bin_high", "price_bin_premium"]

FEATURE_COLUMNS = (["order_id", "customer_id", "product_id", "order_item_id"] + DAY_COLUMNS
                   + ["is_late_delivery"] + CALENDAR_COLUMNS
                   + ["price", "freight_value", "freight_ratio"] + PRODUCT_ATTRIBUTES
                   + ["total_payment_value", "max_installments"] + PRICE_BIN_COLUMNS + ["level_flags"])


@dataclass
class TransactionState:
    """What the initial build learned: fill values, kept states and one-hot levels."""
    medians: dict[str, float | None] = field(default_factory=dict)
    top_states: list[str] = field(default_factory=list)
    levels: dict[str, list[str]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "TransactionState":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TransactionState":
        return cls.from_json(spark.read.text(path).first()[0])


def order_lines(t: Tables) -> DataFrame:
    """Orders ⋈ buyers ⋈ lines ⋈ products ⋈ payment rollup (all left joins, line grain)
    with parsed dates, day counts and calendar parts; nothing imputed yet."""
    orders = t.shop_orders.select(
        "order_id", "customer_id", "order_status",
        parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"),
        parse_ts("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_ts("order_estimated_delivery_date").alias("order_estimated_delivery_date"))
    buyers = t.shoppers.select("customer_id", "customer_state")
    lines = t.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    products = t.products.select("product_id", *PRODUCT_ATTRIBUTES)
    df = (orders.join(buyers, "customer_id", "left")
          .join(lines, "order_id", "left")
          .join(payment_rollup(t.order_payments), "order_id", "left")
          .join(products, "product_id", "left"))
    derived = {**delivery_columns(), **calendar_columns()}
    return df.select(
        "order_id", "customer_id", "product_id", "order_item_id",
        *[derived[c].alias(c) for c in DAY_COLUMNS + ["is_late_delivery"] + CALENDAR_COLUMNS],
        "price", "freight_value", *PRODUCT_ATTRIBUTES, "total_payment_value",
        F.col("max_installments").cast("double").alias("max_installments"),
        "order_status", "customer_state", "payment_type")


def fit_transactions(lines: DataFrame, medians: dict[str, float | None] | None = None,
                     top_k: int = TOP_STATES) -> TransactionState:
    """Fit medians (exact, unless given), the top-k states by line count and the observed levels."""
    medians = medians or fit_medians(lines, IMPUTED_COLUMNS)
    filled = lines.select(*[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in LEVEL_COLUMNS])
    counts = fit_level_counts(filled, LEVEL_COLUMNS)
    top = top_values(counts["customer_state"], top_k)
    states = sorted(set(top) | ({"other"} if len(counts["customer_state"]) > len(top) else set()))
    levels = {"order_status": sorted(v for v, _ in counts["order_status"]),
              "customer_state": states,
              "payment_type": sorted(v for v, _ in counts["payment_type"])}
    return TransactionState(medians=medians, top_states=top, levels=levels)


def transform_transactions(lines: DataFrame, state: TransactionState) -> DataFrame:
    """Apply a fitted state: impute, cap states, bin prices, ratios and level flags."""
    df = impute_values(lines, {c: v for c, v in state.medians.items() if c in lines.columns})
    df = df.fillna("unknown", subset=[c for c in STRING_COLUMNS if c in df.columns])
    df = df.withColumn("customer_state", cap_categories("customer_state", state.top_states))
    bins = price_bin_flags("price")
    return df.select(
        "order_id", "customer_id", "product_id", "order_item_id", *DAY_COLUMNS, "is_late_delivery",
        *CALENDAR_COLUMNS, "price", "freight_value",
        (F.col("freight_value") / (F.col("price") + F.lit(1e-6))).alias("freight_ratio"),
        *PRODUCT_ATTRIBUTES, "total_payment_value", "max_installments",
        *[bins[c].alias(c) for c in PRICE_BIN_COLUMNS],
        level_flags(state.levels).alias("level_flags"))


def transaction_features(t: Tables) -> tuple[DataFrame, TransactionState]:
    """Fit and apply the transaction feature pipeline."""
    with cached(order_lines(t)) as lines:
        state = fit_transactions(lines)
    return transform_transactions(lines, state), state


def _median_fill_sql(col: str, typ: str) -> str:
    fill = f"trunc(med.m_{col})::{typ}" if typ in ("BIGINT", "INTEGER") else f"med.m_{col}"
    return f"coalesce({col}, {fill}) AS {col}"


_TYPES = {"order_item_id": "BIGINT", "purchase_dayofweek": "INTEGER", "purchase_month": "INTEGER",
          "purchase_hour": "INTEGER"}

ORDER_LINES_SQL = f"""
SELECT o.order_id, o.customer_id, i.product_id, i.order_item_id,
       floor(date_diff('microsecond', o.p, o.d) / 86400000000.0)::BIGINT AS delivery_days,
       floor(date_diff('microsecond', o.p, o.e) / 86400000000.0)::BIGINT AS estimated_days,
       (floor(date_diff('microsecond', o.p, o.d) / 86400000000.0)
        - floor(date_diff('microsecond', o.p, o.e) / 86400000000.0))::BIGINT AS delivery_delay_days,
       CASE WHEN floor(date_diff('microsecond', o.p, o.d) / 86400000000.0)
               - floor(date_diff('microsecond', o.p, o.e) / 86400000000.0) > 0 THEN 1 ELSE 0 END::INTEGER
         AS is_late_delivery,
       (isodow(o.p) - 1)::INTEGER AS purchase_dayofweek, month(o.p)::INTEGER AS purchase_month,
       hour(o.p)::INTEGER AS purchase_hour,
       i.price, i.freight_value, {", ".join("pr." + a for a in PRODUCT_ATTRIBUTES)},
       pay.total_payment_value, pay.max_installments::DOUBLE AS max_installments,
       o.order_status, s.customer_state, pay.payment_type
FROM (SELECT order_id, customer_id, order_status, {ts_sql('order_purchase_timestamp')} AS p,
             {ts_sql('order_delivered_customer_date')} AS d, {ts_sql('order_estimated_delivery_date')} AS e
      FROM shop_orders) o
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products pr ON pr.product_id = i.product_id
LEFT JOIN ({PAYMENT_ROLLUP_SQL}) pay ON pay.order_id = o.order_id
"""

TRANSACTION_FEATURES_SQL = f"""
WITH lines AS ({ORDER_LINES_SQL}),
med AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in IMPUTED_COLUMNS)} FROM lines),
filled AS (
  SELECT order_id, coalesce(customer_id, 'unknown') AS customer_id, coalesce(product_id, 'unknown') AS product_id,
         {", ".join(_median_fill_sql(c, _TYPES.get(c, "DOUBLE")) for c in IMPUTED_COLUMNS)},
         {", ".join(DAY_COLUMNS)}, is_late_delivery,
         coalesce(order_status, 'unknown') AS order_status, coalesce(customer_state, 'unknown') AS customer_state,
         coalesce(payment_type, 'unknown') AS payment_type
  FROM lines, med),
top AS (SELECT customer_state FROM filled GROUP BY 1 ORDER BY count(*) DESC, customer_state LIMIT {TOP_STATES}),
capped AS (
  SELECT * REPLACE (CASE WHEN customer_state IN (SELECT customer_state FROM top) THEN customer_state
                         ELSE 'other' END AS customer_state)
  FROM filled),
lv AS (SELECT list(k ORDER BY k) AS keys FROM (
  SELECT DISTINCT 'order_status_' || order_status AS k FROM capped
  UNION SELECT DISTINCT 'customer_state_' || customer_state FROM capped
  UNION SELECT DISTINCT 'payment_type_' || payment_type FROM capped))
SELECT order_id, customer_id, product_id, order_item_id, {", ".join(DAY_COLUMNS)}, is_late_delivery,
       {", ".join(CALENDAR_COLUMNS)}, price, freight_value, freight_value / (price + 1e-6) AS freight_ratio,
       {", ".join(PRODUCT_ATTRIBUTES)}, total_payment_value, max_installments,
       coalesce((price > 0 AND price <= 50)::INTEGER, 0) AS price_bin_low,
       coalesce((price > 50 AND price <= 150)::INTEGER, 0) AS price_bin_medium,
       coalesce((price > 150 AND price <= 500)::INTEGER, 0) AS price_bin_high,
       coalesce((price > 500)::INTEGER, 0) AS price_bin_premium,
       map_from_entries(list_transform(lv.keys, lambda k: {{'key': k, 'value':
         (k = 'order_status_' || order_status OR k = 'customer_state_' || customer_state
          OR k = 'payment_type_' || payment_type)::INTEGER}})) AS level_flags
FROM capped, lv
"""
