"""From raw documents to training shards: the corpus operators one after another.

Each stage takes the documents that its predecessor kept; all but the last return the columns of
documents.  ``run`` writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, mixing, near_duplicates, outliers, sharding
from orderlens.llm.storage import stored

SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive documents and statistical outliers."""
    return outliers.typical_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: five-word shingles, 80% alike."""
    return near_duplicates.distinct_documents(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def make_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard and a slot; shards have near equal bytes."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
    ("shards", make_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
