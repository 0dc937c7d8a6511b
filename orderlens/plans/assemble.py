"""Order-level assembly: roll line-grain transaction features up to orders, join review
features, fill the distance, validate, and write the initial batch and key index."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from orderlens.operators.cleaning import flag_keys, with_keys, without_keys
from orderlens.operators.quality import enforce, validate_table
from orderlens.operators.quantiles import median_map
from orderlens.plans.reviews import REVIEW_FEATURE_COLUMNS
from orderlens.plans.transactions import CALENDAR_COLUMNS, DAY_COLUMNS, PRICE_BIN_COLUMNS, PRODUCT_ATTRIBUTES
from orderlens.sources.lake import Lake, dataset_scan, parquet_sink, partition_append, path_exists

FIRST_LINE_COLUMNS = (DAY_COLUMNS + ["is_late_delivery"] + CALENDAR_COLUMNS
                      + ["total_payment_value", "max_installments"])
ROLLUP_COLUMNS = (["order_id", "items_count", "total_price", "total_freight", "avg_freight_ratio"]
                  + FIRST_LINE_COLUMNS + [f"avg_{a}" for a in PRODUCT_ATTRIBUTES]
                  + ["freight_to_price_ratio"] + PRICE_BIN_COLUMNS + ["level_flags"])
FINAL_COLUMNS = (["order_id", "review_id"] + ROLLUP_COLUMNS[1:] + REVIEW_FEATURE_COLUMNS[2:]
                 + ["has_seller_distance"])
INITIAL_BATCH = "initial"


def order_rollup(tx: DataFrame) -> DataFrame:
    """One row per order: line count, sums, means, and the first line's (lowest
    order_item_id) day, calendar, payment, price-bin and level columns.  A single
    aggregation with partial (map-side) combination; hot orders cannot skew it since an
    order has few lines."""
    first = F.min_by(F.struct(*FIRST_LINE_COLUMNS, *PRICE_BIN_COLUMNS, "level_flags"), "order_item_id")
    agg = tx.groupBy("order_id").agg(
        F.count("*").alias("items_count"), F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"), F.avg("freight_ratio").alias("avg_freight_ratio"),
        first.alias("_first"), *[F.avg(a).alias(f"avg_{a}") for a in PRODUCT_ATTRIBUTES])
    return agg.select(
        "order_id", "items_count", "total_price", "total_freight", "avg_freight_ratio",
        *[F.col(f"_first.{c}").alias(c) for c in FIRST_LINE_COLUMNS],
        *[f"avg_{a}" for a in PRODUCT_ATTRIBUTES],
        (F.col("total_freight") / (F.col("total_price") + F.lit(1e-6))).alias("freight_to_price_ratio"),
        *[F.col(f"_first.{c}").alias(c) for c in PRICE_BIN_COLUMNS], F.col("_first.level_flags").alias("level_flags"))


def join_labels(rollup: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join on order_id: unreviewed orders drop out, several reviews fan out."""
    return rollup.join(reviews, "order_id", "inner").select(
        "order_id", "review_id", *ROLLUP_COLUMNS[1:], *REVIEW_FEATURE_COLUMNS[2:])


def fill_distance(df: DataFrame, median: float | None = None) -> tuple[DataFrame, float | None]:
    """has_seller_distance indicator, then the missing distance set to the exact median of
    the column over this table."""
    if median is None:
        median = median_map(df, ["avg_seller_distance_km"])["avg_seller_distance_km"]
    out = df.withColumn("has_seller_distance", F.col("avg_seller_distance_km").isNotNull().cast("int"))
    if median is not None:
        out = out.withColumn("avg_seller_distance_km", F.coalesce("avg_seller_distance_km", F.lit(median)))
    return out.select(*FINAL_COLUMNS), median


def final_dataset(tx: DataFrame, reviews: DataFrame, lake: Lake) -> tuple[DataFrame, dict]:
    """Validate the inputs, assemble, validate the output, write it as the initial batch of
    the dataset and write the key index.  Returns the written rows and a report."""
    enforce(validate_table(tx, ["order_id"]), "transaction features")
    enforce(validate_table(reviews, ["order_id", "is_satisfied"]), "review features")
    keys = flag_keys(tx)
    # persisted: the median pass and the write both read the assembled rows
    joined = join_labels(order_rollup(tx.withColumn("level_flags", without_keys())), reviews).persist(StorageLevel.MEMORY_AND_DISK)
    filled, med = fill_distance(joined)
    partition_append(filled.withColumn("level_flags", with_keys(keys)), lake.dataset, INITIAL_BATCH)
    spark = tx.sparkSession
    written = spark.read.parquet(f"{lake.dataset}/batch_id={INITIAL_BATCH}")
    enforce(validate_table(written, ["order_id", "is_satisfied"]), "final dataset")
    write_key_index(spark, lake)
    joined.unpersist()
    balance = {r["is_satisfied"]: r["count"] for r in written.groupBy("is_satisfied").count().collect()}
    report = {"rows": sum(balance.values()), "class_balance": balance, "distance_median": med}
    parquet_sink(spark.createDataFrame([(k, n, n / report["rows"]) for k, n in balance.items()], "is_satisfied int, rows bigint, share double"),
                 lake.zone("quality", "final_dataset"))
    return written, report


def known_keys(spark, lake: Lake, except_batch: str | None = None) -> DataFrame | None:
    """Order ids in the key index, without those that one batch has added; None without an index."""
    held = [p for p in lake.layers("index") if path_exists(spark, p)]
    return dataset_scan(spark, *held).where(~F.col("batch_id").eqNullSafe(F.lit(except_batch))).select("order_id") if held else None


def write_key_index(spark, lake: Lake, batch_id: str = INITIAL_BATCH) -> None:
    """Index the order ids of one batch that no other batch has.  Each batch has its own part of
    the index, so older parts are left as they are and a replay rewrites the same one."""
    keys = spark.read.parquet(f"{lake.dataset}/batch_id={batch_id}").select("order_id").distinct()
    others = known_keys(spark, lake, batch_id)
    partition_append(keys if others is None else keys.join(others, "order_id", "left_anti"), lake.index, batch_id)


def _rollup_sql() -> str:
    from orderlens.plans.transactions import TRANSACTION_FEATURES_SQL
    first = ", ".join(f"'{c}': {c}" for c in FIRST_LINE_COLUMNS + PRICE_BIN_COLUMNS + ["level_flags"])
    return f"""
WITH tx AS ({TRANSACTION_FEATURES_SQL}),
g AS (SELECT order_id, count(*)::BIGINT AS items_count, sum(price) AS total_price,
             sum(freight_value) AS total_freight, avg(freight_ratio) AS avg_freight_ratio,
             arg_min({{{first}}}, order_item_id) AS f,
             {", ".join(f"avg({a}) AS avg_{a}" for a in PRODUCT_ATTRIBUTES)}
      FROM tx GROUP BY order_id)
SELECT order_id, items_count, total_price, total_freight, avg_freight_ratio,
       {", ".join(f"f.{c} AS {c}" for c in FIRST_LINE_COLUMNS)},
       {", ".join(f"avg_{a}" for a in PRODUCT_ATTRIBUTES)},
       total_freight / (total_price + 1e-6) AS freight_to_price_ratio,
       {", ".join(f"f.{c} AS {c}" for c in PRICE_BIN_COLUMNS)}, f.level_flags AS level_flags
FROM g"""


ORDER_ROLLUP_SQL = _rollup_sql()


def _final_sql(filled: bool = True) -> str:
    from orderlens.plans.reviews import REVIEW_FEATURES_SQL
    rollup_cols = ", ".join("r." + c for c in ROLLUP_COLUMNS[1:])
    review_cols = ", ".join("v." + c for c in REVIEW_FEATURE_COLUMNS[2:-1])
    dist = ("coalesce(j.avg_seller_distance_km, m.m) AS avg_seller_distance_km" if filled
            else "j.avg_seller_distance_km")
    return f"""
WITH r AS ({ORDER_ROLLUP_SQL}),
v AS ({REVIEW_FEATURES_SQL}),
j AS (SELECT r.order_id, v.review_id, {rollup_cols}, {review_cols}, v.avg_seller_distance_km
      FROM r JOIN v ON v.order_id = r.order_id),
m AS (SELECT median(avg_seller_distance_km) AS m FROM j)
SELECT j.* EXCLUDE (avg_seller_distance_km), {dist},
       (j.avg_seller_distance_km IS NOT NULL)::INTEGER AS has_seller_distance
FROM j, m"""


FINAL_DATASET_SQL = _final_sql(True)
# The assembled rows before the distance is filled (for per-class distance statistics).
JOINED_FEATURES_SQL = _final_sql(False)
