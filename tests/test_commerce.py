"""Sales, retention and delivery reports against SQL and their own laws."""

import os

import pytest
from oracle import assert_same

from orderlens import jobs
from orderlens.plans import commerce


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("job, sql", [(jobs.monthly_category_sales, commerce.MONTHLY_CATEGORY_SALES_SQL),
                                      (jobs.buyer_retention, commerce.BUYER_RETENTION_SQL)])
def test_reports_match_sql(spark, data_dir, job, sql, folder):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)


def test_stage_hours_add_up(spark, sf001):
    rows = jobs.delivery_stages(spark, sf001).toPandas()
    assert set(rows["stage"]) == {"approval", "handling", "transit"}
    counts = rows.groupby(["purchase_month", "is_late_delivery"])["orders"].nunique()
    assert (counts == 1).all() and (rows["median_hours"] <= rows["p90_hours"]).all()
