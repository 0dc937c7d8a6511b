"""Would the model have worked?  Retrain it at the start of each quarter and test it on that quarter.

A row may train a quarter's model only if its order was placed and its review answered before the quarter
began, as it would have been in service.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from orderlens.functions.dates import parse_ts
from orderlens.ml import metrics as mt, models as md, prepare as pp
from orderlens.plans.assemble import FINAL_COLUMNS
from orderlens.sources.tables import Tables

DATES = ["bought", "answered", "quarter"]


def dated_rows(dataset: DataFrame, t: Tables) -> DataFrame:
    """Labelled dataset rows with the start of their purchase quarter and the times of purchase and answer."""
    bought = t.shop_orders.select("order_id", parse_ts("order_purchase_timestamp").alias("bought"))
    answered = t.order_reviews.select("order_id", "review_id", parse_ts("review_answer_timestamp").alias("answered")).dropDuplicates(["order_id", "review_id"])
    return (dataset.where(F.col(pp.LABEL).isNotNull()).join(bought, "order_id").join(answered, ["order_id", "review_id"], "left")
            .withColumn("quarter", F.date_trunc("quarter", "bought").cast("timestamp_ntz")))


def feature_columns(dated: DataFrame) -> DataFrame:
    """The same rows with each feature as a number of its own: looking flags up in a map costs far more, and every
    quarter reads all rows before it."""
    features = dated.select(*FINAL_COLUMNS)
    return dated.select(*pp.KEY_COLUMNS, pp.LABEL, *DATES, *pp.raw_features(features, pp.feature_spec(features)))


def fit_logistic(rows: DataFrame) -> PipelineModel:
    """The logistic preset with medians, scaling and class weights from these rows alone."""
    train = rows.drop(*DATES).withColumns({"label": F.col(pp.LABEL).cast("int"), "split": F.lit("train"), "train_rank": F.lit(0)})
    spec, prepared = pp.fit_spec(train, pp.feature_spec(train))
    try:
        weights = pp.balanced_weights(prepared)
        weighted = prepared.withColumn("weight", F.when(F.col("label") == 1, weights[1][1]).otherwise(weights[0][1]))
        return md.fit_pipeline(weighted, spec, spec.kept, "logistic", dict(md.PRESETS["logistic"]), weighted=True)
    finally:
        prepared.unpersist()


def rolling_backtest(dataset: DataFrame, t: Tables, parallelism: int = 3) -> DataFrame:
    """Per quarter: rows to train and test on, the share of satisfied ones, and the model's F1 and ROC AUC.
    Quarters whose past lacks a class are left out."""
    rows = feature_columns(dated_rows(dataset, t)).persist()

    def test(quarter) -> tuple | None:
        known = rows.where((F.col("bought") < F.lit(quarter)) & (F.col("answered") < F.lit(quarter)))
        classes = {r["label"]: r["count"] for r in known.groupBy(F.col(pp.LABEL).alias("label")).count().collect()}
        if len(classes) < 2:
            return None
        asked = rows.where(F.col("quarter") == F.lit(quarter)).withColumn("label", F.col(pp.LABEL).cast("int"))
        scored = md.score(fit_logistic(known), asked, ["label"]).persist()
        n, share = scored.agg(F.count("*"), F.avg("label")).first()
        f1, auc = mt.binary_metrics(scored).first()["f1"], mt.roc_auc(scored).first()["auc"]
        scored.unpersist()
        return f"{quarter.year}-Q{(quarter.month + 2) // 3}", sum(classes.values()), n, share, f1, auc

    quarters = [r[0] for r in rows.where("quarter is not null").select("quarter").distinct().orderBy("quarter").collect()]
    with ThreadPoolExecutor(parallelism) as pool:
        found = [r for r in pool.map(test, quarters) if r]
    rows.unpersist()
    return dataset.sparkSession.createDataFrame(found, "quarter string, train_rows bigint, test_rows bigint, satisfied_share double, f1 double, roc_auc double")
