"""Session construction and shared-storage locations.

Every job that writes intermediate or output tables does so under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """The JVM only interprets methods of over 8,000 bytes, and a row of some seventy features makes a larger one
    when a whole stage becomes one method.  Beyond this limit Spark writes smaller ones."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself.  Spark's checkpoint folder below it is new for every
    application; what later sessions must find again is kept here."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"
