"""Data-quality checks as tables: each check is a row with a value and a status.

All checks of one table are computed in a single aggregation pass; enforcing them
collects only the check rows (bounded by the number of columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.functions.dates import floor_days, parse_ts


class QualityGateError(RuntimeError):
    """Raised when a check of a gate fails."""


def _is_missing(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    m = F.col(c).isNull()
    return (m | F.isnan(c)) if t in ("double", "float") else m


def validate_table(df: DataFrame, required: list[str] | None = None, high_null: float = 0.5) -> DataFrame:
    """rows, columns, has_<col> per required column, null_total and high_null_<col> for
    columns whose NULL share is strictly above ``high_null``."""
    required = list(required or ["order_id"])
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.col("_rows").cast("double")
    checks = [F.struct(F.lit("rows").alias("check_name"), rows.alias("value"),
                       F.when(rows > 0, "pass").otherwise("fail").alias("status")),
              F.struct(F.lit("columns").alias("check_name"), F.lit(float(len(cols))).alias("value"),
                       F.lit("pass").alias("status"))]
    for c in required:
        ok = c in cols
        checks.append(F.struct(F.lit(f"has_{c}").alias("check_name"), F.lit(1.0 if ok else 0.0).alias("value"),
                               F.lit("pass" if ok else "fail").alias("status")))
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    checks.append(F.struct(F.lit("null_total").alias("check_name"), total.cast("double").alias("value"),
                           F.lit("pass").alias("status")))
    for i, c in enumerate(cols):
        share = F.try_divide(F.col(f"_n{i}").cast("double"), rows)
        checks.append(F.struct(F.lit(f"high_null_{c}").alias("check_name"), share.alias("value"),
                               F.when(share > high_null, "warn").alias("status")))
    out = agg.select(F.inline(F.array(*checks)))
    return out.where(F.col("status").isNotNull())


VALIDATE_TABLE_SQL_TEMPLATE = """
WITH a AS (SELECT count(*) AS n, {null_counts} FROM {table})
SELECT * FROM (
  SELECT 'rows' AS check_name, n::DOUBLE AS value, CASE WHEN n > 0 THEN 'pass' ELSE 'fail' END AS status FROM a
  UNION ALL SELECT 'columns', {ncols}::DOUBLE, 'pass'
  UNION ALL SELECT 'has_order_id', {has_order_id}::DOUBLE, CASE WHEN {has_order_id} = 1 THEN 'pass' ELSE 'fail' END
  UNION ALL SELECT 'null_total', ({null_total})::DOUBLE, 'pass' FROM a
  {high}
)
"""


def validate_table_sql(table: str, columns: list[str]) -> str:
    nulls = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL OR (typeof({c}) = 'DOUBLE' AND isnan({c}::DOUBLE))) AS n_{c}"
                      for c in columns)
    high = "\n  ".join(f"UNION ALL SELECT 'high_null_{c}', n_{c} / n::DOUBLE, 'warn' FROM a WHERE n_{c} / n::DOUBLE > 0.5"
                       for c in columns)
    return VALIDATE_TABLE_SQL_TEMPLATE.format(
        null_counts=nulls, table=table, ncols=len(columns), has_order_id=int("order_id" in columns),
        null_total=" + ".join(f"n_{c}" for c in columns), high=high)


def enforce(checks: DataFrame, what: str) -> list:
    """Collect the check rows and raise ``QualityGateError`` when any has status 'fail'."""
    rows = checks.collect()
    failed = [r.asDict() for r in rows if r["status"] == "fail"]
    if failed:
        raise QualityGateError(f"{what}: failed checks {failed}")
    return rows


def range_violations(df: DataFrame) -> DataFrame:
    """delivery_days_negative (NULL passes) and price_negative_or_null, one pass."""
    agg = df.agg(F.count_if(F.col("delivery_days") < 0).alias("d"),
                 F.count_if(F.col("price").isNull() | (F.col("price") < 0)).alias("p"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("delivery_days_negative").alias("rule"), F.col("d").alias("violations")),
        F.struct(F.lit("price_negative_or_null").alias("rule"), F.col("p").alias("violations"))))).withColumn(
        "passed", F.col("violations") == 0)


def order_line_days(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the delivery days of their order (before any filling)."""
    o = orders.select("order_id", floor_days(parse_ts("order_purchase_timestamp"),
                                             parse_ts("order_delivered_customer_date")).alias("delivery_days"))
    return items.select("order_id", "price").join(o, "order_id", "left")


def increment_days(rows: DataFrame) -> DataFrame:
    return rows.select("price", floor_days(parse_ts("order_purchase_timestamp"),
                                           parse_ts("order_delivered_customer_date")).alias("delivery_days"))


def staging_gate(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Checks over the two staging tables: not_empty, has_column, null_share per column,
    negative_delivery_days and bad_price on the transaction table."""
    parts = []
    for name, df, required in [("transactions", transactions, ["order_id"]),
                               ("reviews", reviews, ["order_id", "is_satisfied"])]:
        cols = df.columns
        extra = []
        if name == "transactions":
            extra = [F.count_if(F.col("delivery_days") < 0).alias("_neg"),
                     F.count_if(F.col("price").isNull() | (F.col("price") < 0)).alias("_bad")]
        agg = df.agg(F.count("*").alias("_rows"),
                     *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)], *extra)
        rows = F.col("_rows").cast("double")
        checks = [F.struct(F.lit("not_empty").alias("check_name"), F.lit(name).alias("table_name"),
                           F.lit(None).cast("string").alias("column_name"), rows.alias("value"),
                           F.when(rows > 0, "pass").otherwise("fail").alias("status"))]
        for c in required:
            ok = c in cols
            checks.append(F.struct(F.lit("has_column").alias("check_name"), F.lit(name).alias("table_name"),
                                   F.lit(c).alias("column_name"), F.lit(1.0 if ok else 0.0).alias("value"),
                                   F.lit("pass" if ok else "fail").alias("status")))
        for i, c in enumerate(cols):
            share = F.try_divide(F.col(f"_n{i}").cast("double"), rows)
            checks.append(F.struct(F.lit("null_share").alias("check_name"), F.lit(name).alias("table_name"),
                                   F.lit(c).alias("column_name"), share.alias("value"),
                                   F.when(share > 0.5, "warn").otherwise("pass").alias("status")))
        if extra:
            for check, col in [("negative_delivery_days", "_neg"), ("bad_price", "_bad")]:
                checks.append(F.struct(F.lit(check).alias("check_name"), F.lit(name).alias("table_name"),
                                       F.lit(None).cast("string").alias("column_name"),
                                       F.col(col).cast("double").alias("value"),
                                       F.when(F.col(col) > 0, "fail").otherwise("pass").alias("status")))
        parts.append(agg.select(F.inline(F.array(*checks))))
    return parts[0].unionByName(parts[1])


def _shop_orders_columns() -> list[str]:
    from orderlens.schemas import SOURCE_SCHEMAS
    return [f.name for f in SOURCE_SCHEMAS["shop_orders"].fields]


# DuckDB twin of the default validation (shop_orders, order_id required).
VALIDATE_TABLE_SQL = validate_table_sql("shop_orders", _shop_orders_columns())

VALIDATE_RANGES_SQL = """
WITH d AS (
  SELECT i.price, floor(date_diff('microsecond',
           CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) / 86400000000.0) AS delivery_days
  FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id)
SELECT 'delivery_days_negative' AS rule, count(*) FILTER (WHERE delivery_days < 0) AS violations,
       count(*) FILTER (WHERE delivery_days < 0) = 0 AS passed FROM d
UNION ALL
SELECT 'price_negative_or_null', count(*) FILTER (WHERE price IS NULL OR price < 0),
       count(*) FILTER (WHERE price IS NULL OR price < 0) = 0 FROM d
"""


def _staging_gate_sql() -> str:
    from orderlens.plans.reviews import REVIEW_FEATURES_SQL, REVIEW_FEATURE_COLUMNS
    from orderlens.plans.transactions import FEATURE_COLUMNS, TRANSACTION_FEATURES_SQL
    doubles = {"price", "freight_value", "freight_ratio", "product_weight_g", "product_length_cm", "product_height_cm",
               "product_width_cm", "product_photos_qty", "product_name_lenght", "product_description_lenght",
               "total_payment_value", "max_installments", "response_hours", "tfidf_norm", "avg_seller_distance_km"}

    def missing(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in doubles else f"{c} IS NULL"

    parts = []
    for table, sql, cols, required in [("transactions", TRANSACTION_FEATURES_SQL, FEATURE_COLUMNS, ["order_id"]),
                                       ("reviews", REVIEW_FEATURES_SQL, REVIEW_FEATURE_COLUMNS,
                                        ["order_id", "is_satisfied"])]:
        src = f"({sql})"
        parts.append(f"SELECT 'not_empty' AS check_name, '{table}' AS table_name, NULL::VARCHAR AS column_name, "
                     f"count(*)::DOUBLE AS value, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM {src}")
        for c in required:
            parts.append(f"SELECT 'has_column', '{table}', '{c}', 1.0, 'pass'")
        for c in cols:
            parts.append(f"SELECT 'null_share', '{table}', '{c}', count(*) FILTER (WHERE {missing(c)}) / count(*)::DOUBLE, "
                         f"CASE WHEN count(*) FILTER (WHERE {missing(c)}) / count(*)::DOUBLE > 0.5 THEN 'warn' ELSE 'pass' END "
                         f"FROM {src}")
        if table == "transactions":
            parts.append(f"SELECT 'negative_delivery_days', '{table}', NULL, count(*) FILTER (WHERE delivery_days < 0)::DOUBLE, "
                         f"CASE WHEN count(*) FILTER (WHERE delivery_days < 0) > 0 THEN 'fail' ELSE 'pass' END FROM {src}")
            parts.append(f"SELECT 'bad_price', '{table}', NULL, count(*) FILTER (WHERE price IS NULL OR price < 0)::DOUBLE, "
                         f"CASE WHEN count(*) FILTER (WHERE price IS NULL OR price < 0) > 0 THEN 'fail' ELSE 'pass' END "
                         f"FROM {src}")
    return "\nUNION ALL ".join(parts)


STAGING_GATE_SQL = _staging_gate_sql()
