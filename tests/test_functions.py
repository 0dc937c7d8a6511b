"""Edge cases of the scalar functions, cleaning and rollup operators on small hand-made rows."""

from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_columns, delivery_columns, parse_ts
from orderlens.functions.geo import haversine_km
from orderlens.functions.stopwords import PORTUGUESE_STOP_WORDS
from orderlens.functions.text import count_content_tokens, fold_text, has_text, review_text
from orderlens.operators.cleaning import impute_values, price_bin, price_bin_flags
from orderlens.operators.quantiles import median_map
from orderlens.operators.relational import payment_rollup


def test_delivery_days_floor_elapsed_time(spark):
    rows = [("2024-01-01 23:00:00", "2024-01-02 01:00:00", "2024-01-05 00:00:00"),
            ("2024-01-01 23:00:00", "2024-01-01 21:00:00", "2024-01-05 00:00:00"),
            ("2024-01-01 23:00:00", None, "2024-01-05 00:00:00"),
            ("2024-01-01 23:00:00", "2024-01-09 00:00:00", "2024-01-05 00:00:00")]
    df = spark.createDataFrame(rows, "p string, d string, e string").select(
        parse_ts("p").alias("order_purchase_timestamp"), parse_ts("d").alias("order_delivered_customer_date"),
        parse_ts("e").alias("order_estimated_delivery_date"))
    cols = delivery_columns()
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [r["delivery_days"] for r in got] == [0, -1, None, 7]
    assert [r["is_late_delivery"] for r in got] == [0, 0, 0, 1]
    assert got[3]["estimated_days"] == 3 and got[3]["delivery_delay_days"] == 4


def test_junk_timestamps_are_null(spark):
    junk = ["", "N/A", "null", "2021-02-30 10:00:00", "2021/01/01 10:00:00", "2021-01-01T10:00:00", "2021-1-1 1:1:1"]
    df = spark.createDataFrame([(j,) for j in junk], "s string")
    assert all(r[0] is None for r in df.select(parse_ts("s")).collect())


def test_calendar_parts_monday_is_zero(spark):
    df = spark.createDataFrame([("2024-01-01 23:00:00",)], "s string").select(
        parse_ts("s").alias("order_purchase_timestamp"))
    r = df.select(*[c.alias(n) for n, c in calendar_columns().items()]).first()
    assert (r["purchase_dayofweek"], r["purchase_month"], r["purchase_hour"]) == (0, 1, 23)


def test_payment_rollup_largest_single_payment(spark):
    df = spark.createDataFrame([("o", 1, "voucher", 1, 30.0), ("o", 2, "voucher", 1, 30.0),
                                ("o", 3, "credit_card", 3, 50.0), ("t", 1, "boleto", 1, 10.0),
                                ("t", 2, "voucher", 1, 10.0)],
                               "order_id string, payment_sequential long, payment_type string, "
                               "payment_installments long, payment_value double")
    got = {r["order_id"]: r for r in payment_rollup(df).collect()}
    assert got["o"]["total_payment_value"] == 110.0 and got["o"]["payment_type"] == "credit_card"
    assert got["o"]["max_installments"] == 3
    assert got["t"]["payment_type"] == "boleto"  # tie broken by type ascending


def test_median_is_exact_and_fills(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    m = median_map(df, ["x"])
    assert m["x"] == 2.5
    assert [r[0] for r in impute_values(df, m).collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_price_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 50.0, 50.01, 150.0, 500.0, 500.01, None]], "price double")
    assert [r[0] for r in df.select(price_bin("price")).collect()] == [
        None, "low", "medium", "medium", "high", "premium", None]
    flags = df.select(*[c.alias(n) for n, c in price_bin_flags().items()]).collect()
    assert sum(flags[0]) == 0 and flags[1]["price_bin_low"] == 1 and flags[5]["price_bin_premium"] == 1


def test_normalize_text_and_presence(spark):
    assert fold_text("Não ESTÁ") == "não esta".replace("ã", "a")
    df = spark.createDataFrame([(None, "Não ESTÁ"), ("\t ", None), ("Café", "x")],
                               "review_comment_title string, review_comment_message string")
    got = df.select(review_text().alias("t"), has_text("review_comment_title").alias("h")).collect()
    assert got[0]["t"] == " nao esta"
    assert got[1]["h"] == 0 and got[1]["t"] == "\t  "
    assert got[2]["t"] == "cafe x"  # decomposed accent removed like the precomposed one


def test_token_count_keeps_repeats_and_punctuation(spark):
    df = spark.createDataFrame([("nao nao, bom bom x",), ("a bb\tcc\r\ndd",)], "t string")
    got = [r[0] for r in df.select(count_content_tokens("t", PORTUGUESE_STOP_WORDS)).collect()]
    assert got == [3, 3]


def test_haversine_and_missing_coordinates(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0), (float("nan"), 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 3) == 111.195 and got[1] is None and got[2] is None


def test_satisfaction_label_keeps_null(spark):
    from orderlens.plans.reviews import satisfied
    df = spark.createDataFrame([(5,), (4,), (3,), (None,)], "review_score long")
    assert [r[0] for r in df.select(satisfied()).collect()] == [1, 1, 0, None]
