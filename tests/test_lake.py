"""Sources and sinks: CSV exports with quoted line breaks, previews, partition appends and
the dataset scan that aligns batches by name and type."""

import os

from pyspark.sql import functions as F

from orderlens.sources import lake as lk
from orderlens.sources.tables import csv_scan


def test_csv_scan_keeps_quoted_line_breaks(spark, scratch):
    # made-up review export for the test, with a comment spanning two lines
    path = f"{scratch}/reviews_csv"
    rows = spark.createDataFrame(
        [("r1", "o1", 5, "Ótimo", "chegou rápido\nrecomendo", "2023-01-01 10:00:00", "2023-01-02 10:00:00"),
         ("r2", "o2", None, None, 'disse "nunca"', "2023-01-03 10:00:00", None)],
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    rows.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = {r["review_id"]: r for r in csv_scan(spark, path, "order_reviews").collect()}
    assert len(back) == 2
    assert back["r1"]["review_comment_message"] == "chegou rápido\nrecomendo"
    assert back["r2"]["review_score"] is None and back["r2"]["review_comment_message"] == 'disse "nunca"'


def test_preview_is_first_rows_by_key_with_header(spark, scratch):
    df = spark.range(120).select(F.format_string("o%03d", 119 - F.col("id")).alias("order_id"),
                                 F.lit("r").alias("review_id"), F.create_map(F.lit("k"), F.lit(1)).alias("m"))
    head = lk.preview_sink(df, f"{scratch}/preview", ["order_id", "review_id"])
    assert [r["order_id"] for r in head.collect()][:3] == ["o000", "o001", "o002"] and head.count() == 50
    text = spark.read.option("header", True).csv(f"{scratch}/preview")
    assert text.count() == 50 and text.columns == ["order_id", "review_id", "m"]


def test_partition_append_and_dataset_scan(spark, scratch):
    path = f"{scratch}/dataset"
    lk.partition_append(spark.createDataFrame([("a", 1)], "order_id string, items_count long"), path, "initial")
    lk.partition_append(spark.createDataFrame([("b", 2, "f.csv")], "order_id string, items_count int, file_name string"),
                        path, "inc-1")
    lk.partition_append(spark.createDataFrame([("b", 3, "f.csv")], "order_id string, items_count int, file_name string"),
                        path, "inc-1")
    scanned = lk.dataset_scan(spark, path)
    rows = sorted((r["batch_id"], r["order_id"], r["items_count"], r["file_name"]) for r in scanned.collect())
    assert rows == [("inc-1", "b", 3, "f.csv"), ("initial", "a", 1, None)]
    assert dict(scanned.dtypes)["items_count"] == "bigint"
    assert lk.dataset_batches(spark, path) == ["inc-1", "initial"]


def test_scan_plan_does_not_grow_with_batches(spark, scratch):
    path = f"{scratch}/dataset"
    for i in range(5):
        lk.partition_append(spark.createDataFrame([(str(i), i)], f"order_id string, c{i} int"), path, f"b{i}")
    scanned = lk.dataset_scan(spark, path)
    assert scanned._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r["order_id"]: [r[f"c{i}"] for i in range(5)] for r in scanned.collect()} == {str(i): [i if i == j else None for j in range(5)] for i in range(5)}


def test_dataset_scan_fails_without_batches(spark, scratch):
    import pytest
    with pytest.raises(FileNotFoundError):
        lk.dataset_scan(spark, f"{scratch}/nothing")


def test_input_fingerprint_follows_content(spark, scratch, tmp_path_factory):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    a = lk.input_fingerprint(spark, [path])
    assert a == lk.input_fingerprint(spark, [path])
    spark.range(4).write.mode("overwrite").parquet(path)
    assert lk.input_fingerprint(spark, [path]) != a
    assert os.path.basename(path) == "t"
