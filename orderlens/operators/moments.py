"""Count, range, mean and deviation of many numeric columns in one pass.

An aggregation with hundreds of sums compiles into methods that are too large for the JVM to optimise, so
tasks add up their columns with NumPy and Spark sums what they found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.operators.quantiles import large_batches


class Moments(NamedTuple):
    """``squares``: sum of the squared distances from the mean."""
    n: int
    low: float | None
    high: float | None
    mean: float | None
    squares: float | None


def _sums(fills: list[float]):
    """Per group and column: count, least, largest, and sums of the distances from the fill value and of their squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_batches(batches):
            groups = table.column(0).to_numpy()
            found = []
            for place, fill in enumerate(fills):
                column = table.column(place + 1).to_numpy()
                values = column[~np.isnan(column)] if np.isnan(fill) else np.where(np.isnan(column), fill, column)
                owner = groups[~np.isnan(column)] if np.isnan(fill) else groups
                for group in np.unique(owner):
                    own = values[owner == group]
                    apart = own - (0.0 if np.isnan(fill) else fill)
                    found.append((int(group), place, len(own), own.min(), own.max(), apart.sum(), apart @ apart))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["group", "place", "n", "low", "high", "s", "q"])

    return run


def column_moments(df: DataFrame, columns: list[str], fills: dict[str, float | None] | None = None, by: str | None = None) -> dict[int, dict[str, Moments]]:
    """Group number (column ``by``; 0 without it) → column → its moments, with NULL and NaN replaced by the column's
    fill value or, without one, left out."""
    held = [(fills or {}).get(c) for c in columns]
    at = [float("nan") if v is None else float(v) for v in held]
    rows = df.select((F.col(by) if by else F.lit(0)).cast("int").alias("group"), *[F.col("`" + c.replace("`", "``") + "`").cast("double").alias(f"value_{i}") for i, c in enumerate(columns)])
    summed = (rows.mapInArrow(_sums(at), "group long, place long, n long, low double, high double, s double, q double").groupBy("group", "place")
              .agg(F.sum("n"), F.min("low"), F.max("high"), F.sum("s"), F.sum("q")).collect())
    out: dict[int, dict[str, Moments]] = {}
    for group, place, n, low, high, s, q in summed:
        mean = (held[place] or 0.0) + s / n
        out.setdefault(group, {})[columns[place]] = Moments(n, low, high, mean, max(0.0, q - s * s / n))
    return out
