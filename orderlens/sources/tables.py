"""Readers for the source tables: Parquet or CSV exports with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import SOURCE_SCHEMAS


def parquet_scan(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read one Parquet table; with ``name`` the declared schema is applied (no inference)."""
    reader = spark.read
    if name is not None:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV export with a header under its declared schema.

    Free-text columns may hold quoted line breaks, so multi-line parsing and the standard
    double-quote escape are on; only the requested columns are kept (pruned at the scan).
    """
    df = (spark.read.schema(SOURCE_SCHEMAS[name]).option("header", True)
          .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
          .csv(path))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the source tables of one folder (``<root>/<name><suffix>``, a file or a
    folder of Parquet files)."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        return parquet_scan(self.spark, self.path(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self[name]
        raise AttributeError(name)


def file_stream(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of landed files under its declared schema.  A file
    source watches a folder; a single landed file is picked out of its folder by name."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.format(fmt).option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())
    return reader.format(fmt).load(path)
