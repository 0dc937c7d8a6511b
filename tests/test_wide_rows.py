"""Rows of many features run in methods that the JVM compiles."""

from orderlens import jobs


def test_feature_jobs_keep_wide_rows_out_of_huge_methods(spark, sf001):
    jobs.shared_lake(spark, sf001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
