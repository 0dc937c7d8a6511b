"""Increment routing and restartable incremental loads into the append-only dataset.

Raw increment rows arrive as inbox files (``file_name`` identifies the file).  A load:

1. takes the files not yet recorded in ``done/`` and writes them down in ``started/`` as one batch;
2. routes the rows with the state saved by the initial build, sends rows that fail
   parsing or range checks to ``quarantine/`` with a reason;
3. drops rows whose order_id another batch has, by the key index;
4. overwrites only its own ``batch_id`` partition of the dataset and of the key index, and
   only then records the files as done.

A load that stopped anywhere is finished first, with the files it had started with, whatever has
arrived since.  Each step can be repeated, so no row is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.functions.dates import calendar_columns, delivery_columns, parse_ts
from orderlens.operators.cleaning import cap_categories, impute_values, level_flags, price_bin_flags
from orderlens.plans import assemble
from orderlens.plans.transactions import CALENDAR_COLUMNS, DAY_COLUMNS, PRICE_BIN_COLUMNS, TransactionState
from orderlens.sources.lake import Lake, dataset_batches, dataset_scan, partition_append, path_exists

# Files moved below a done/ folder have been loaded.
ARCHIVED = r"(^|/)done/"

ROUTED_COLUMNS = (["file_name", "order_id"] + DAY_COLUMNS + ["is_late_delivery"] + CALENDAR_COLUMNS
                  + ["price", "freight_value", "freight_ratio"] + PRICE_BIN_COLUMNS + ["level_flags"])


def file_manifest(rows: DataFrame) -> DataFrame:
    """One row per inbox file: rows, kind ('raw': carries purchase timestamps) and whether it
    is still pending (not under a 'done/' folder), ordered by file name."""
    return (rows.groupBy("file_name").agg(F.count("*").alias("rows"))
            .select("file_name", "rows", F.lit("raw").alias("kind"),
                    (~F.col("file_name").rlike(ARCHIVED)).alias("pending"))
            .orderBy("file_name"))


FILE_MANIFEST_SQL = """
SELECT file_name, count(*) AS rows, 'raw' AS kind, NOT regexp_matches(file_name, '(^|/)done/') AS pending
FROM increment_rows GROUP BY file_name
"""


def _parsed(rows: DataFrame) -> DataFrame:
    ts = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    return rows.select(*[parse_ts(c).alias(c) if c in ts else F.col(c) for c in rows.columns])


def route_increment(rows: DataFrame, state: TransactionState) -> tuple[DataFrame, DataFrame]:
    """Raw increment rows → (feature rows, quarantined rows with a reason)."""
    derived = {**delivery_columns(), **calendar_columns()}
    p = _parsed(rows)
    p = p.select("*", *[derived[c].alias(c) for c in DAY_COLUMNS + ["is_late_delivery"] + CALENDAR_COLUMNS])
    reason = (F.when(F.col("order_purchase_timestamp").isNull(), "bad_purchase_timestamp")
              .when(F.col("delivery_days") < 0, "negative_delivery_days"))
    p = p.withColumn("_reason", reason)
    bad = p.where(F.col("_reason").isNotNull())
    good = p.where(F.col("_reason").isNull())
    fills = {c: state.medians.get(c) for c in ["price", "freight_value", "product_weight_g"] + CALENDAR_COLUMNS}
    good = impute_values(good, {c: v for c, v in fills.items() if v is not None})
    good = good.fillna("unknown", subset=["order_status", "customer_state", "payment_type"])
    good = good.withColumn("customer_state", cap_categories("customer_state", state.top_states))
    bins = price_bin_flags("price")
    routed = good.select(
        "file_name", "order_id", *DAY_COLUMNS, "is_late_delivery", *CALENDAR_COLUMNS, "price", "freight_value",
        (F.col("freight_value") / (F.col("price") + F.lit(1e-6))).alias("freight_ratio"),
        *[bins[c].alias(c) for c in PRICE_BIN_COLUMNS], level_flags(state.levels).alias("level_flags"),
        "product_weight_g", "payment_installments")
    quarantined = bad.select("file_name", "order_id", F.col("_reason").alias("reason"))
    return routed, quarantined


def increment_routing(rows: DataFrame, state: TransactionState) -> DataFrame:
    return route_increment(rows, state)[0].select(*ROUTED_COLUMNS)


def pending_rows(spark: SparkSession, rows: DataFrame, lake: Lake) -> DataFrame:
    """Rows of inbox files that are neither archived nor recorded as loaded."""
    waiting = rows.where(~F.col("file_name").rlike(ARCHIVED))
    done_path = lake.zone("done")
    if not path_exists(spark, done_path):
        return waiting
    return waiting.join(spark.read.parquet(done_path).select("file_name").distinct(), "file_name", "left_anti")


def _next_batch(spark: SparkSession, rows: DataFrame, lake: Lake) -> str | None:
    """The load that was started but not finished, else a new one of all pending files."""
    started, done = lake.zone("started"), lake.zone("done")
    if unfinished := set(dataset_batches(spark, started)) - set(dataset_batches(spark, done)):
        return min(unfinished)
    files = pending_rows(spark, rows, lake).select("file_name").distinct()
    sig = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("file_name")).alias("h")).first()
    if not sig["n"]:
        return None
    batch_id = f"inc-{sig['n']}-{sig['h'] & 0xFFFFFFFFFFFFFFFF:016x}"
    partition_append(files, started, batch_id)
    return batch_id


def _load(spark: SparkSession, rows: DataFrame, lake: Lake, shape) -> tuple[list[str], int]:
    """Append the pending files' new orders, one batch after another: ``shape`` turns their rows into
    dataset rows and rejected rows (or None).  Returns the ids of the batches and their rows."""
    loaded, n_new = [], 0
    while batch_id := _next_batch(spark, rows, lake):
        files = spark.read.parquet(f"{lake.zone('started')}/batch_id={batch_id}")
        shaped, rejected = shape(rows.join(files, "file_name", "left_semi"))
        if rejected is not None:
            partition_append(rejected, lake.zone("quarantine"), batch_id)
        known = assemble.known_keys(spark, lake, batch_id)
        if known is not None:
            shaped = shaped.join(known, "order_id", "left_anti")
        partition_append(shaped, lake.dataset, batch_id, lake.layers("dataset")[:-1])
        if path_exists(spark, f"{lake.dataset}/batch_id={batch_id}"):
            n_new += spark.read.parquet(f"{lake.dataset}/batch_id={batch_id}").count()
            loaded.append(batch_id)
            assemble.write_key_index(spark, lake, batch_id)
        # recording the files as done is the last step: a stop before it replays this batch
        partition_append(files, lake.zone("done"), batch_id)
    return loaded, n_new


def incremental_load(spark: SparkSession, rows: DataFrame, lake: Lake, state: TransactionState) -> DataFrame:
    """Append the new orders of the pending inbox files as one batch; returns one row ``new_rows``.
    Rejected rows go to the quarantine in every load, also when no order is new."""
    def shape(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
        routed, quarantined = route_increment(pending, state)
        return routed.select(*ROUTED_COLUMNS), quarantined

    return spark.createDataFrame([(_load(spark, rows, lake, shape)[1],)], "new_rows bigint")


def processed_load(spark: SparkSession, rows: DataFrame, lake: Lake) -> DataFrame:
    """Append inbox files that already have the dataset's columns (and ``file_name``): their values
    pass through as they are.  Returns the appended rows."""
    loaded, _ = _load(spark, rows, lake, lambda pending: (pending, None))
    if not loaded:
        return spark.createDataFrame([], rows.schema)
    return dataset_scan(spark, lake.dataset).where(F.col("batch_id").isin(loaded)).select(*rows.columns)


def key_index(spark: SparkSession, lake: Lake) -> DataFrame:
    """The key index (empty when missing)."""
    known = assemble.known_keys(spark, lake)
    return spark.createDataFrame([], "order_id string") if known is None else known


def _increment_sql() -> tuple[str, str]:
    from orderlens.operators.relational import ts_sql
    from orderlens.plans.assemble import FINAL_DATASET_SQL
    routed = f"""
SELECT order_id FROM (
  SELECT order_id, {ts_sql('order_purchase_timestamp')} AS p, {ts_sql('order_delivered_customer_date')} AS d
  FROM increment_rows WHERE NOT regexp_matches(file_name, '(^|/)done/'))
WHERE p IS NOT NULL AND coalesce(floor(date_diff('microsecond', p, d) / 86400000000.0) >= 0, true)"""
    known = f"SELECT DISTINCT order_id FROM ({FINAL_DATASET_SQL})"
    new = f"SELECT order_id FROM ({routed}) WHERE order_id NOT IN (SELECT order_id FROM ({known}))"
    load = f"SELECT count(*) AS new_rows FROM ({new})"
    index = f"SELECT order_id FROM ({known}) UNION SELECT order_id FROM ({new})"
    return load, index


INCREMENTAL_LOAD_SQL, KEY_INDEX_SQL = _increment_sql()


def _routing_sql() -> str:
    from orderlens.operators.relational import ts_sql
    from orderlens.plans.transactions import TRANSACTION_FEATURES_SQL
    state = TRANSACTION_FEATURES_SQL.split("SELECT order_id, customer_id, product_id, order_item_id")[0]
    day = "86400000000.0"
    return f"""{state},
inc AS (SELECT file_name, order_id, coalesce(order_status, 'unknown') AS st, coalesce(customer_state, 'unknown') AS cs,
               coalesce(payment_type, 'unknown') AS pt, price, freight_value,
               {ts_sql('order_purchase_timestamp')} AS p, {ts_sql('order_delivered_customer_date')} AS d,
               {ts_sql('order_estimated_delivery_date')} AS e FROM increment_rows),
dd AS (SELECT *, floor(date_diff('microsecond', p, d) / {day})::BIGINT AS delivery_days,
              floor(date_diff('microsecond', p, e) / {day})::BIGINT AS estimated_days
       FROM inc WHERE p IS NOT NULL),
ok AS (SELECT dd.* REPLACE (CASE WHEN cs IN (SELECT customer_state FROM top) THEN cs ELSE 'other' END AS cs,
                            coalesce(price, med.m_price) AS price,
                            coalesce(freight_value, med.m_freight_value) AS freight_value)
       FROM dd, med WHERE delivery_days IS NULL OR delivery_days >= 0)
SELECT file_name, order_id, delivery_days, estimated_days, (delivery_days - estimated_days)::BIGINT AS delivery_delay_days,
       CASE WHEN delivery_days - estimated_days > 0 THEN 1 ELSE 0 END::INTEGER AS is_late_delivery,
       (isodow(p) - 1)::INTEGER AS purchase_dayofweek, month(p)::INTEGER AS purchase_month,
       hour(p)::INTEGER AS purchase_hour, price, freight_value, freight_value / (price + 1e-6) AS freight_ratio,
       coalesce((price > 0 AND price <= 50)::INTEGER, 0) AS price_bin_low,
       coalesce((price > 50 AND price <= 150)::INTEGER, 0) AS price_bin_medium,
       coalesce((price > 150 AND price <= 500)::INTEGER, 0) AS price_bin_high,
       coalesce((price > 500)::INTEGER, 0) AS price_bin_premium,
       map_from_entries(list_transform(lv.keys, lambda k: {{'key': k, 'value':
         (k = 'order_status_' || st OR k = 'customer_state_' || cs OR k = 'payment_type_' || pt)::INTEGER}}))
         AS level_flags
FROM ok, lv"""


INCREMENT_ROUTING_SQL = _routing_sql()
