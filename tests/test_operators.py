"""Rollups, joins, quality checks, sampling, splits, weights, metrics and the incremental
load on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from orderlens.ml import metrics as mt, prepare as pp
from orderlens.operators import cleaning, quality, sampling
from orderlens.plans import assemble, incremental
from orderlens.plans.transactions import TransactionState
from orderlens.sources.lake import Lake, dataset_scan, partition_append


def _tx_rows(spark):
    cols = assemble.FIRST_LINE_COLUMNS
    base = {c: 0 for c in cols}
    rows = []
    for oid, item, price in [("o1", 2, 600.0), ("o1", 1, 20.0), ("o2", 1, 80.0)]:
        r = dict(base, order_id=oid, order_item_id=item, price=price, freight_value=5.0, freight_ratio=5.0 / price,
                 total_payment_value=1.0, max_installments=1.0,
                 price_bin_low=int(price <= 50), price_bin_medium=int(50 < price <= 150), price_bin_high=0,
                 price_bin_premium=int(price > 500), level_flags={"order_status_delivered": 1})
        for a in ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
                  "product_photos_qty", "product_name_lenght", "product_description_lenght"]:
            r[a] = 1.0
        rows.append(r)
    return spark.createDataFrame(rows)


def test_rollup_takes_first_line_by_item_number(spark):
    out = {r["order_id"]: r for r in assemble.order_rollup(_tx_rows(spark)).collect()}
    assert out["o1"]["items_count"] == 2 and out["o1"]["total_price"] == 620.0
    assert out["o1"]["price_bin_low"] == 1 and out["o1"]["price_bin_premium"] == 0


def test_join_labels_drops_unreviewed_and_fans_out(spark):
    roll = assemble.order_rollup(_tx_rows(spark))
    cols = ["order_id", "review_id", "review_score", "is_satisfied", "has_title", "has_message",
            "review_text_length", "response_hours", "tfidf_norm", "avg_seller_distance_km"]
    reviews = spark.createDataFrame([("o2", "r1", 5, 1, 0, 0, 0, 1.0, 0.0, None),
                                     ("o2", "r2", 1, 0, 0, 1, 2, 2.0, 1.0, 10.0)],
                                    "order_id string, review_id string, review_score long, is_satisfied int, "
                                    "has_title int, has_message int, review_text_length int, response_hours double, "
                                    "tfidf_norm double, avg_seller_distance_km double")
    joined = assemble.join_labels(roll, reviews.select(*cols))
    assert joined.count() == 2 and {r["order_id"] for r in joined.collect()} == {"o2"}
    filled, med = assemble.fill_distance(joined)
    assert med == 10.0 and sorted(r["has_seller_distance"] for r in filled.collect()) == [0, 1]


def test_validate_table_half_null_is_not_flagged(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "order_id string, x double")
    checks = {r["check_name"]: (r["value"], r["status"]) for r in quality.validate_table(df).collect()}
    assert "high_null_x" not in checks and checks["rows"] == (2.0, "pass") and checks["null_total"][0] == 1.0
    df2 = spark.createDataFrame([("a", None), ("b", None), ("c", 1.0)], "order_id string, x double")
    checks2 = {r["check_name"]: r["status"] for r in quality.validate_table(df2, ["order_id", "y"]).collect()}
    assert checks2["high_null_x"] == "warn" and checks2["has_y"] == "fail"
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.validate_table(df2, ["y"]), "t")


def test_range_rules_null_delivery_passes_null_price_fails(spark):
    df = spark.createDataFrame([(None, 10.0), (3, None)], "delivery_days long, price double")
    got = {r["rule"]: (r["violations"], r["passed"]) for r in quality.range_violations(df).collect()}
    assert got == {"delivery_days_negative": (0, True), "price_negative_or_null": (1, False)}


def test_sample_is_exact_size_and_partition_independent(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("review_id"), F.lit("o").alias("order_id"))
    a = [r[0] for r in sampling.sample_n(df, 37).collect()]
    b = [r[0] for r in sampling.sample_n(df.repartition(7), 37).collect()]
    assert len(a) == 37 and a == b
    assert sampling.sample_n(df, 5000).count() == 1000


def test_rekey_counts_up(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("order_id"), F.lit("r").alias("review_id"))
    ids = sorted(r[0] for r in sampling.sample_rekey(df, "20231001", 4).collect())
    assert ids == [f"inc-20231001-00000{i}" for i in range(4)]


def test_stratified_split_counts_and_weights(spark):
    rows = spark.range(100).select(F.format_string("o%03d", "id").alias("order_id"), F.lit("r").alias("review_id"),
                                   (F.col("id") < 80).cast("int").alias("is_satisfied"),
                                   F.col("id").cast("double").alias("x"))
    split = pp.stratified_split(rows)
    counts = {(r["split"], r["label"]): r["count"] for r in split.groupBy("split", "label").count().collect()}
    assert counts == {("train", 1): 48, ("train", 0): 12, ("validation", 1): 16, ("validation", 0): 4,
                      ("test", 1): 16, ("test", 0): 4}
    again = {r["order_id"]: r["split"] for r in pp.stratified_split(rows.repartition(5)).collect()}
    assert again == {r["order_id"]: r["split"] for r in split.collect()}
    spec = pp.feature_spec(split)
    _, prepared = pp.fit_spec(split, spec)
    w = pp.balanced_weights(prepared)
    assert w[1] == (48, 0.625) and w[0] == (12, 2.5)


def test_metrics_edge_cases(spark):
    none_pos = spark.createDataFrame([(1, 0.2, 0), (0, 0.1, 0)], "label int, score double, prediction int")
    m = mt.binary_metrics(none_pos).first()
    assert (m["precision"], m["recall"], m["f1"], m["accuracy"]) == (0.0, 0.0, 0.0, 0.5)
    ties = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert mt.roc_auc(ties).first()["auc"] == 0.875
    curve = mt.roc_curve(ties).collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    one_class = spark.createDataFrame([(1, 0.3)], "label int, score double")
    assert mt.roc_auc(one_class).first()["auc"] is None
    cm = mt.confusion_matrix(none_pos).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == 2


def _increment(spark, rows):
    return spark.createDataFrame(rows, "file_name string, order_id string, order_status string, customer_state string, "
                                       "payment_type string, order_purchase_timestamp string, "
                                       "order_delivered_customer_date string, order_estimated_delivery_date string, "
                                       "price double, freight_value double, payment_installments long, "
                                       "product_weight_g double")


def test_incremental_load_skips_known_keys_and_replays_to_nothing(spark, scratch):
    lake = Lake(scratch)
    initial = spark.createDataFrame([("a", "r1", 1)], "order_id string, review_id string, is_satisfied int")
    partition_append(initial, lake.dataset, "initial")
    assemble.write_key_index(spark, lake)
    state = TransactionState(medians={"price": 10.0, "freight_value": 1.0}, top_states=["SP"],
                             levels={"order_status": ["delivered"], "customer_state": ["SP", "other"],
                                     "payment_type": ["boleto"]})
    ts = "2023-09-01 10:00:00"
    rows = _increment(spark, [("f1.csv", o, "delivered", "SP", "boleto", ts, "2023-09-03 10:00:00",
                               "2023-09-10 00:00:00", 20.0, 2.0, 1, 100.0) for o in ["a", "b", "b"]]
                      + [("f1.csv", "c", "delivered", "RJ", "boleto", "N/A", None, "2023-09-10 00:00:00",
                          20.0, 2.0, 1, 100.0)])
    assert incremental.incremental_load(spark, rows, lake, state).first()["new_rows"] == 2
    assert incremental.incremental_load(spark, rows, lake, state).first()["new_rows"] == 0
    scanned = dataset_scan(spark, lake.dataset)
    assert scanned.count() == 3
    keys = {r[0] for r in incremental.key_index(spark, lake).collect()}
    assert keys == {"a", "b"}
    quarantined = spark.read.parquet(lake.zone("quarantine")).collect()
    assert [(r["order_id"], r["reason"]) for r in quarantined] == [("c", "bad_purchase_timestamp")]


def test_routing_uses_saved_state(spark):
    state = TransactionState(medians={"price": 10.0, "freight_value": 1.0}, top_states=["SP"],
                             levels={"order_status": ["delivered"], "customer_state": ["SP", "other"],
                                     "payment_type": ["boleto"]})
    rows = _increment(spark, [("f", "x", "shipped", "RJ", None, "2023-09-01 10:00:00", None, "2023-09-10 00:00:00",
                               None, 2.0, 1, None)])
    r = incremental.increment_routing(rows, state).first()
    assert r["price"] == 10.0 and r["price_bin_low"] == 1
    assert r["level_flags"] == {"order_status_delivered": 0, "customer_state_SP": 0, "customer_state_other": 1,
                                "payment_type_boleto": 0}


def test_flag_maps_travel_as_bytes_and_come_back(spark):
    rows = spark.createDataFrame([("a", {"state_RJ": 0, "state_SP": 1}), ("b", {"state_RJ": 1, "state_SP": 0})], "order_id string, level_flags map<string,int>")
    bare = rows.withColumn("level_flags", cleaning.without_keys())
    assert dict(bare.dtypes)["level_flags"] == "array<tinyint>"
    back = bare.withColumn("level_flags", cleaning.with_keys(cleaning.flag_keys(rows)))
    assert back.dtypes == rows.dtypes and sorted(back.collect()) == sorted(rows.collect())


def test_staging_gate_stops_on_failed_checks(spark):
    tx = spark.createDataFrame([("a", -1, 10.0), ("b", 2, None), ("c", None, 5.0)],
                               "order_id string, delivery_days long, price double")
    rv = spark.createDataFrame([("a", None), ("b", None), ("c", 1.0)], "order_id string, x double")
    checks = {(r["check_name"], r["table_name"], r["column_name"]): (r["value"], r["status"])
              for r in quality.staging_gate(tx, rv).collect()}
    assert checks[("negative_delivery_days", "transactions", None)] == (1.0, "fail")
    assert checks[("bad_price", "transactions", None)] == (1.0, "fail")
    assert checks[("has_column", "reviews", "is_satisfied")] == (0.0, "fail")
    assert checks[("null_share", "reviews", "x")][1] == "warn"
    assert checks[("null_share", "transactions", "delivery_days")][1] == "pass"
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.staging_gate(tx, rv), "staging gate")


STATE = TransactionState(medians={"price": 10.0, "freight_value": 1.0}, top_states=["SP"],
                         levels={"order_status": ["delivered"], "customer_state": ["SP", "other"], "payment_type": ["boleto"]})


def _order(file, order, bought="2023-09-01 10:00:00"):
    return (file, order, "delivered", "SP", "boleto", bought, "2023-09-03 10:00:00", "2023-09-10 00:00:00", 20.0, 2.0, 1, 100.0)


def _lake_with_one_order(spark, root):
    lake = Lake(root)
    partition_append(spark.createDataFrame([("a", "r1", 1)], "order_id string, review_id string, is_satisfied int"), lake.dataset, "initial")
    assemble.write_key_index(spark, lake)
    return lake


@pytest.mark.parametrize("after", range(6))
def test_a_load_that_stopped_is_finished_before_new_files(spark, scratch, monkeypatch, after):
    """Stop after each write (files started, quarantine, rows, index, files done), then let a file arrive."""
    lake, writes = _lake_with_one_order(spark, scratch), []

    def write(*args, append=partition_append):
        if len(writes) == after:
            raise InterruptedError
        append(*args)
        writes.append(args[1])

    monkeypatch.setattr(incremental, "partition_append", write)
    monkeypatch.setattr(assemble, "partition_append", write)
    rows = [_order("f1.csv", o) for o in "abb"] + [_order("f1.csv", "x", "N/A")]
    try:
        incremental.incremental_load(spark, _increment(spark, rows), lake, STATE)
    except InterruptedError:
        assert after < 5
    monkeypatch.undo()
    rows += [_order("f2.csv", o) for o in "ac"]
    incremental.incremental_load(spark, _increment(spark, rows), lake, STATE)
    assert sorted(r["order_id"] for r in dataset_scan(spark, lake.dataset).collect()) == list("abbc")
    assert sorted(r["order_id"] for r in incremental.key_index(spark, lake).collect()) == list("abc")
    assert spark.read.parquet(lake.zone("quarantine")).count() == 1
    assert incremental.incremental_load(spark, _increment(spark, rows), lake, STATE).first()["new_rows"] == 0


def test_a_lake_reads_its_base_in_place(spark, scratch):
    base = _lake_with_one_order(spark, f"{scratch}/base")
    lake = Lake(f"{scratch}/own", base)
    assert incremental.incremental_load(spark, _increment(spark, [_order("f", o) for o in "ab"]), lake, STATE).first()["new_rows"] == 1
    scanned = dataset_scan(spark, *lake.layers("dataset"))
    assert sorted((r["order_id"], r["review_id"], r["price"]) for r in scanned.collect()) == [("a", "r1", None), ("b", None, 20.0)]
    assert dataset_scan(spark, base.dataset).count() == 1


def test_inbox_of_many_files_without_the_archived_ones(spark, scratch):
    lake = _lake_with_one_order(spark, scratch)
    rows = _increment(spark, [_order(f"f{i}.csv", f"o{i}") for i in range(50)] + [_order("inbox/done/old.csv", "archived")])
    assert incremental.incremental_load(spark, rows, lake, STATE).first()["new_rows"] == 50
    keys = [r[0] for r in incremental.key_index(spark, lake).collect()]
    assert sorted(keys) == sorted(["a", *(f"o{i}" for i in range(50))])


def test_rejected_rows_are_kept_when_no_order_is_new(spark, scratch):
    lake = _lake_with_one_order(spark, scratch)
    rows = _increment(spark, [_order("bad.csv", "x", "N/A"), _order("bad.csv", "y", "")])
    assert incremental.incremental_load(spark, rows, lake, STATE).first()["new_rows"] == 0
    assert {r["order_id"] for r in spark.read.parquet(lake.zone("quarantine")).collect()} == {"x", "y"}
    assert incremental.incremental_load(spark, rows, lake, STATE).first()["new_rows"] == 0


def test_processed_files_pass_through(spark, scratch):
    lake = _lake_with_one_order(spark, scratch)
    rows = spark.createDataFrame([("p.parquet", "a", "r9", 0), ("p.parquet", "b", "r2", 1), ("p.parquet", "b", "r3", 0)],
                                 "file_name string, order_id string, review_id string, is_satisfied int")
    added = incremental.processed_load(spark, rows, lake)
    assert sorted((r["order_id"], r["review_id"], r["is_satisfied"]) for r in added.collect()) == [("b", "r2", 1), ("b", "r3", 0)]
    assert incremental.processed_load(spark, rows, lake).count() == 0


def test_rekeyed_ids_keep_all_digits(spark):
    from orderlens.operators.sampling import sample_rekey
    rows = spark.createDataFrame([("x", "r1"), ("y", "r2")], "order_id string, review_id string")
    assert {r["order_id"] for r in sample_rekey(rows, "20230901", 5, 1).collect()} == {"inc-20230901-000000", "inc-20230901-000001"}


def test_histogram_puts_edge_values_into_the_upper_bin(spark):
    from orderlens.plans.reports import histogram
    rows = spark.range(45).select(F.col("id").cast("double").alias("v"))
    for r in histogram(rows, "days", 40).collect():
        inside = [v for v in range(45) if r["lower"] <= v < r["upper"] or r["bin"] == 39 and v == 44]
        assert r["n"] == len(inside), r
