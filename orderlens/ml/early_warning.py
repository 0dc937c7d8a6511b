"""Which orders without a score yet are likely to end in dissatisfaction?

The model learns from reviewed orders but sees only what exists before a review does.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from orderlens.ml import models as md
from orderlens.ml.experiments import TrainingSet
from orderlens.operators.quantiles import median_map

REVIEW_FEATURES = ["has_title", "has_message", "review_text_length", "response_hours", "tfidf_norm"]


def fit_early_model(ts: TrainingSet) -> PipelineModel:
    """The logistic preset without features of the review itself."""
    names = [n for n in ts.spec.kept if n not in REVIEW_FEATURES]
    return md.fit_pipeline(ts.weighted("train"), ts.spec, names, "logistic", dict(md.PRESETS["logistic"]), weighted=True, columns=True)


def unscored_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders without any review that has a score."""
    return orders.select("order_id").join(reviews.where("review_score is not null").select("order_id"), "order_id", "left_anti")


def order_features(rollup: DataFrame, distance: DataFrame, dataset: DataFrame) -> DataFrame:
    """Order rollups with their distance; a missing one is filled as in ``dataset``."""
    known = dataset.where("has_seller_distance = 1")
    fill = median_map(known, ["avg_seller_distance_km"])["avg_seller_distance_km"]
    return rollup.join(distance, "order_id", "left").withColumn("has_seller_distance", F.col("avg_seller_distance_km").isNotNull().cast("int")).withColumn(
        "avg_seller_distance_km", F.coalesce("avg_seller_distance_km", F.lit(fill).cast("double")))


def early_warning_scores(model: PipelineModel, orders: DataFrame, features: DataFrame) -> DataFrame:
    """``risk`` of dissatisfaction for each order."""
    return md.score(model, orders.join(features, "order_id"), ["order_id"]).select("order_id", (1 - F.col("score")).alias("risk"))
