"""The trained model in service, and what it learns from: no look into the future, no drift on equal tables."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.ml import backtest, drift
from orderlens.plans import history
from orderlens.sources.tables import Tables


def test_served_predictions_equal_batch_scores_and_a_restart_adds_none(spark, sf001, scratch):
    first = jobs.served_model_stream(spark, sf001, scratch).collect()
    batch = {f"{r['order_id']}:{r['review_id']}": r["probability"] for r in jobs.batch_score(spark, sf001).collect()}
    assert {r["id"] for r in first} == set(batch)
    assert max(abs(r["prediction"][0] - batch[r["id"]]) for r in first) < 1e-4
    # A made-up message of the wrong width arrives before the restart.
    late = spark.createDataFrame([("late", '{"id": "late", "features": [[1, 2]]}')], "key string, value string")
    late.write.mode("append").json(f"{scratch}/requests")
    assert jobs.served_model_stream(spark, sf001, scratch).count() == len(first)
    errors = spark.read.parquet(f"{scratch}/answers/errors").collect()
    assert [(r["id"], r["reason"]) for r in errors] == [("late", "bad_width")]


def test_request_stream_resumes_in_its_folder(spark, sf001, scratch):
    first = jobs.stream_score(spark, sf001, scratch).count()
    assert jobs.stream_score(spark, sf001, scratch).count() == first > 0
    assert jobs.decode_requests(spark, sf001, f"{scratch}/decoded").count() == jobs.decode_requests(spark, sf001, f"{scratch}/decoded").count()


def test_later_events_leave_a_sellers_history_unchanged(spark, sf001):
    class Until(Tables):
        """The tables as they were at a given time."""
        time = "2022-06-01 00:00:00"

        def __getitem__(self, name):
            table = super().__getitem__(name)
            if name == "shop_orders":
                known = table.where(F.col("order_purchase_timestamp") < self.time)
                return known.withColumn("order_delivered_customer_date", F.when(F.col("order_delivered_customer_date") < self.time, F.col("order_delivered_customer_date")))
            return table.where(F.col("review_answer_timestamp") < self.time) if name == "order_reviews" else table

    then = {(r["order_id"], r["seller_id"]): r for r in history.seller_history_features(Until(spark, sf001)).where("earlier_orders is not null").collect()}
    now = {(r["order_id"], r["seller_id"]): r for r in history.seller_history_features(Tables(spark, sf001)).collect()}
    assert len(then) > 100 and all(now[k] == r for k, r in then.items())


def test_equal_tables_do_not_drift_and_moved_values_do(spark, scratch):
    flags = F.create_map(F.concat(F.lit("state_"), (F.col("id") % 3).cast("string")), F.lit(1))
    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 97).cast("double").alias("x"), flags.alias("level_flags"))
    drift.fit_profile(rows, ["x"], ["state"]).save(spark, scratch)
    profile = drift.FeatureProfile.load(spark, scratch)
    assert {r["feature"]: r["psi"] for r in drift.feature_drift(profile, rows).collect()} == {"x": 0, "state": 0}
    moved = {r["feature"]: r["psi"] for r in drift.feature_drift(profile, rows.withColumn("x", F.col("x") + 50)).collect()}
    assert moved["x"] > 0.2 and moved["state"] == 0


def test_training_rows_are_answered_before_their_quarter(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(backtest, "fit_logistic", lambda rows: seen.append(rows.agg(F.max("bought"), F.max("answered")).first()))
    monkeypatch.setattr(backtest.md, "score", lambda model, rows, keep: rows.select("label", F.lit(0.6).alias("score"), F.lit(1).alias("prediction")))
    found = backtest.rolling_backtest(jobs.dataset_rows(spark, sf001), Tables(spark, sf001), parallelism=1).collect()
    assert len(found) == len(seen) > 5
    for r, latest in zip(found, seen):
        begins = f"{r['quarter'][:4]}-{3 * int(r['quarter'][-1]) - 2:02d}-01"
        assert max(map(str, latest)) < begins


def test_backtest_reads_flags_as_columns(spark, sf001):
    rows = backtest.feature_columns(backtest.dated_rows(jobs.dataset_rows(spark, sf001), Tables(spark, sf001)))
    types = dict(rows.dtypes)
    assert not [c for c, t in types.items() if t.startswith("map")]
    assert {types[c] for c in types if c.startswith("customer_state_")} == {"double"}


def test_roundtrip_scores_are_read_not_scored_again(spark, sf001):
    out = jobs.model_roundtrip(spark, sf001)
    assert out.inputFiles() and all("/scores/" in f for f in out.inputFiles())
    assert out.count() == out.where("p_before = p_after").count() > 0


def test_early_warnings_cover_orders_without_a_score(spark, sf001):
    t = Tables(spark, sf001)
    found = {r["order_id"]: r["risk"] for r in jobs.early_warning_scores(spark, sf001).collect()}
    scored = {r[0] for r in t.order_reviews.where("review_score is not null").select("order_id").collect()}
    assert set(found) == {r[0] for r in t.shop_orders.select("order_id").collect()} - scored
    assert all(0 <= risk <= 1 for risk in found.values())
