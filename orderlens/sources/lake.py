"""Lake zones and sinks: raw landing, staging tables, previews and the append-only dataset.

Layout under one root URI (any Hadoop file system):

    raw/<table>/                 landed source tables (Parquet)
    staging/<name>/              feature tables of the daily build
    preview/<zone>/<name>/       first 50 rows of a written table as CSV with a header
    state/<name>/                fitted state (JSON text) reused by increments
    dataset/batch_id=<id>/       the append-only feature dataset, one partition per batch
    dataset/_schema/             columns of all its batches, so that one scan reads them all
    index/                       distinct order_id of the dataset (key index)
    started/, done/              inbox files of every load, written before and after its rows
    quarantine/batch_id=<id>/    rejected increment rows with a reason
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.schemas import RAW_TABLES, SOURCE_SCHEMAS

PREVIEW_ROWS = 50


class Lake:
    """Folders of one lake.  With a ``base``, its dataset and index are read in place as older batches;
    only this lake is written to."""

    def __init__(self, root: str, base: Lake | None = None):
        self.root = root.rstrip("/")
        self.base = base

    def layers(self, zone: str) -> list[str]:
        """The folders that hold a zone, the base's first."""
        return [*(self.base.layers(zone) if self.base else []), self.zone(zone)]

    def zone(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def dataset(self) -> str:
        return self.zone("dataset")

    @property
    def index(self) -> str:
        return self.zone("index")


def parquet_sink(df: DataFrame, path: str) -> None:
    """Overwrite a table with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def preview_sink(df: DataFrame, path: str, keys: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Write the first ``n`` rows by ``keys`` (ascending, NULL first) as one CSV file with a
    header and return those rows.  The top-n is a bounded ``TakeOrderedAndProject``."""
    head = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    # CSV holds scalars only; nested columns (maps, arrays) are written as JSON text
    flat = head.select(*[F.to_json(c).alias(c) if t.startswith(("map", "array", "struct")) else F.col(c)
                         for c, t in head.dtypes])
    flat.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return head


def write_with_preview(df: DataFrame, lake: Lake, zone: str, name: str, keys: list[str]) -> DataFrame:
    """Overwrite ``<zone>/<name>`` and its preview; returns the table read back from storage
    (which also cuts the lineage of whatever produced it)."""
    path = lake.zone(zone, name)
    parquet_sink(df, path)
    written = df.sparkSession.read.parquet(path)
    preview_sink(written, lake.zone("preview", zone, name), keys)
    return written


def stored_schema(spark: SparkSession, paths: list[str]) -> StructType:
    """Columns of all batches in some folders, with the type each had first."""
    held: dict[str, StructField] = {}
    for path in paths:
        versions = [v for v in _folders(spark, f"{path}/_schema") if path_exists(spark, f"{path}/_schema/{v}/_SUCCESS")]
        if versions:
            text = spark.read.text(f"{path}/_schema/{max(versions)}").first()[0]
            held = {**{f.name: f for f in StructType.fromJson(json.loads(text)).fields}, **held}
    return StructType(list(held.values()))


def partition_append(df: DataFrame, path: str, batch_id: str, older: list[str] | None = None) -> None:
    """Write one batch as partition ``batch_id=<id>``; other batches are untouched, and a
    replay of the same batch id replaces only its own partition.  Columns that earlier batches (here
    or in the folders ``older``) have are cast to their type; new ones are added to the stored schema."""
    spark = df.sparkSession
    own, known = stored_schema(spark, [path]), stored_schema(spark, [*(older or []), path])
    types = {f.name: f.dataType for f in known}
    df = df.select(*[F.col(f"`{f.name}`").cast(types[f.name]).alias(f.name) if types.get(f.name, f.dataType) != f.dataType else F.col(f"`{f.name}`")
                     for f in df.schema])
    if new := [f for f in df.schema if f.name not in own.names]:
        merged = StructType([StructField(f.name, f.dataType) for f in [*own, *new]])
        spark.createDataFrame([(merged.json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/_schema/{len(merged):06d}")
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _folders(spark: SparkSession, path: str) -> list[str]:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []


def dataset_batches(spark: SparkSession, path: str) -> list[str]:
    """Batch ids present in the dataset (from partition directories, no data read)."""
    return [name[len("batch_id="):] for name in _folders(spark, path) if name.startswith("batch_id=")]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def dataset_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Every batch of the append-only dataset as one table, with the columns of all batches (missing
    ones NULL).  Each folder is one scan however many batches it has; fails when there is none."""
    held = [p for p in paths if dataset_batches(spark, p)]
    if not held:
        raise FileNotFoundError(f"dataset {', '.join(paths)} has no batch")
    schema = StructType([*stored_schema(spark, held), StructField("batch_id", StringType())])
    out = spark.read.schema(schema).parquet(held[0])
    for path in held[1:]:
        out = out.unionByName(spark.read.schema(schema).parquet(path))
    return out


def raw_ingest(spark: SparkSession, source_root: str, lake: Lake, tables: list[str] = RAW_TABLES,
               fmt: str = "parquet", min_tables: int = 8) -> DataFrame:
    """Land each raw source table with its declared schema in ``raw/`` (overwriting), write
    its preview, and return one row per table with the rows landed."""
    from orderlens.sources.tables import csv_scan
    present = [t for t in tables if path_exists(spark, f"{source_root}/{t}.{fmt}")]
    if len(present) < min_tables:
        raise FileNotFoundError(f"only {len(present)} of {len(tables)} raw tables present")
    counts = []
    for name in tables:
        src = f"{source_root}/{name}.{fmt}"
        if name in present:
            df = (spark.read.schema(SOURCE_SCHEMAS[name]).parquet(src) if fmt == "parquet"
                  else csv_scan(spark, src, name))
        else:
            df = spark.createDataFrame([], SOURCE_SCHEMAS[name])
        landed = write_with_preview(df, lake, "raw", name, [df.columns[0]])
        counts.append(landed.groupBy().agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the paths, sizes and modification times of input files (folders are listed
    recursively), so derived tables can be reused exactly while their inputs are unchanged."""
    import hashlib
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    h = hashlib.md5()
    for p in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            h.update(f"{p}:missing".encode())
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


RAW_INGEST_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
