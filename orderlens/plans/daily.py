"""The daily build: land raw tables, build both staging branches, gate them, assemble the
initial dataset, then load the pending increments.  Each step reads what the previous one
wrote, so a failed step can be rerun on its own; a failed gate stops the build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.caching import cached
from orderlens.operators.quality import enforce, staging_gate
from orderlens.plans import assemble, incremental, reviews, transactions
from orderlens.sources.lake import Lake, raw_ingest, write_with_preview
from orderlens.sources.tables import Tables


def stage_transactions(spark: SparkSession, tables: Tables, lake: Lake) -> tuple[DataFrame, transactions.TransactionState]:
    """Fit and write the line-grain transaction staging table, its preview and state."""
    with cached(transactions.order_lines(tables)) as lines:
        state = transactions.fit_transactions(lines)
        written = write_with_preview(transactions.transform_transactions(lines, state), lake, "staging", "transactions", ["order_id", "order_item_id"])
    state.save(spark, lake.zone("state", "transactions"))
    return written, state


def stage_reviews(spark: SparkSession, tables: Tables, lake: Lake) -> tuple[DataFrame, list[str]]:
    """Fit and write the review staging table and the vocabulary."""
    with cached(reviews.base_review_features(tables.order_reviews)) as base:
        vocab = reviews.vocabulary_terms(reviews.fit_vocabulary(base))
        written = write_with_preview(reviews.transform_reviews(tables, base, vocab), lake, "staging", "reviews", ["order_id", "review_id"])
    spark.createDataFrame([(t,) for t in vocab], "term string").write.mode("overwrite").parquet(lake.zone("state", "vocabulary"))
    return written, vocab


def build_dataset(spark: SparkSession, tables: Tables, lake: Lake) -> tuple[DataFrame, dict]:
    """Write both staging tables and the fitted state, stop if a check on them fails, then
    assemble the initial batch.  Returns its rows and a report."""
    tx_written, _ = stage_transactions(spark, tables, lake)
    rv_written, _ = stage_reviews(spark, tables, lake)
    gate = lake.zone("quality", "staging_gate")
    staging_gate(tx_written, rv_written).write.mode("overwrite").parquet(gate)
    enforce(spark.read.parquet(gate), "staging gate")
    return assemble.final_dataset(tx_written, rv_written, lake)


def daily_feature_build(spark: SparkSession, source_root: str, lake: Lake, increments: DataFrame | None = None) -> DataFrame:
    """Run the build and return one row per step: step, status, rows."""
    steps = []
    landed = raw_ingest(spark, source_root, lake)
    steps.append(("raw_ingest", "done", sum(r["row_count"] for r in landed.collect())))
    raw = Tables(spark, lake.zone("raw"), suffix="")
    written, report = build_dataset(spark, raw, lake)
    steps.append(("staging_gate", "passed", None))
    steps.append(("final_dataset", "done", report["rows"]))
    if increments is not None:
        state = transactions.TransactionState.load(spark, lake.zone("state", "transactions"))
        new = incremental.incremental_load(spark, increments, lake, state).first()["new_rows"]
        steps.append(("incremental_load", "done", new))
    return spark.createDataFrame(steps, "step string, status string, rows bigint")
