"""Caches that end with the work they serve."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` for several passes; what is still read from it later is computed again."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def fetched(df: DataFrame) -> DataFrame:
    """A result of a few rows, computed now, so that its inputs can be let go."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
