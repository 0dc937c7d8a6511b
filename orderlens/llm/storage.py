"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import work_dir

BROADCAST_ROWS = 1_000_000
LAST_ID = (1 << 63) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back: a lost executor costs
    only its running tasks, and the planner knows the table's size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """For stored ``keys`` (a few numbers a row) that texts are looked up by: up to ``BROADCAST_ROWS``
    they travel to the texts, more meet them in a shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def id_or_hash(doc_id: Column, text: Column) -> Column:
    """The id as a number; for a missing one a hash of the text, in the upper quarter of all numbers."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID) - F.shiftrightunsigned(F.xxhash64(text), 2))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
