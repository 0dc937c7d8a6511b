"""Feature pipeline edge cases on tiny hand-made source tables."""

from orderlens.plans import assemble, transactions as tx
from orderlens.schemas import SOURCE_SCHEMAS
from orderlens.sources.tables import Tables


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_lineless_order_gets_one_imputed_row(spark, scratch):
    # made-up orders for the test: o1 has two lines, o2 one line, o3 none
    ts = "2023-01-02 10:00:00"
    _write(spark, scratch, "shop_orders", [(o, f"c{o}", "delivered", ts, None, None, "2023-01-05 10:00:00",
                                            "2023-01-09 00:00:00") for o in ("o1", "o2", "o3")])
    _write(spark, scratch, "shoppers", [(f"c{o}", f"u{o}", 1000, "city", "SP") for o in ("o1", "o2", "o3")])
    _write(spark, scratch, "order_items", [("o1", 1, "p1", "s1", ts, 20.0, 2.0), ("o1", 2, "p1", "s1", ts, 600.0, 9.0),
                                           ("o2", 1, "p1", "s1", ts, 100.0, 5.0)])
    _write(spark, scratch, "products", [("p1", "cat", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0)])
    _write(spark, scratch, "order_payments", [("o1", 1, "credit_card", 2, 630.0), ("o2", 1, "boleto", 1, 105.0)])
    feats, state = tx.transaction_features(Tables(spark, scratch))
    rows = {(r["order_id"], r["order_item_id"]): r for r in feats.collect()}
    assert len(rows) == 4
    lineless = rows[("o3", 1)]
    assert lineless["price"] == 100.0 and lineless["product_id"] == "unknown"
    assert lineless["level_flags"]["payment_type_unknown"] == 1
    assert state.medians["price"] == 100.0
    roll = {r["order_id"]: r for r in assemble.order_rollup(feats).collect()}
    assert roll["o3"]["items_count"] == 1 and roll["o3"]["total_price"] == 100.0
    assert roll["o1"]["items_count"] == 2 and roll["o1"]["price_bin_low"] == 1 and roll["o1"]["price_bin_premium"] == 0
    assert roll["o1"]["delivery_days"] == 3 and roll["o1"]["is_late_delivery"] == 0
