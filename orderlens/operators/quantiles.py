"""Exact and approximate quantiles that stay distributed at any group size.

Spark's ``median``/``percentile`` aggregates keep every distinct value of a group in one task's
memory.  ``exact_quantiles`` narrows instead: the range of the values is cut into equal parts, and the
number of values in each, with the least and the largest, tells which part holds each rank.  A part of
one value, or one whose end is wanted, settles the rank; the others are cut again.  Tasks count their
own rows, so only these counts are sent around, never the values.
Groups (``by``) are expected to be few, e.g. classes or report categories.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# A range is cut into at most 2 ** PART_BITS parts.
PART_BITS = 12
ROWS_AT_ONCE = 50_000

# Group, column, least and largest value.
Range = tuple[int, int, float, float]


def _target_ranks(n: int, q: float, interpolation: str) -> tuple[list[int], Fraction]:
    """0-based ranks needed for quantile q of n values, plus the interpolation fraction."""
    qf = Fraction(str(q))
    if interpolation == "linear":
        pos = (n - 1) * qf
        lo = math.floor(pos)
        hi = math.ceil(pos)
        return [lo, hi], pos - lo
    if interpolation == "nearest":  # smallest value whose cumulative share is >= q
        k = max(1, math.ceil(qf * n))
        return [k - 1], Fraction(0)
    raise ValueError(interpolation)


def _places(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of these doubles, so that any range can be halved down to one value."""
    bits = (values + 0.0).view(np.int64)
    return np.where(bits < 0, -(bits & np.int64(2 ** 63 - 1)), bits)


def large_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """Batches of a task put together to about ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _cut(ranges: list[Range]):
    """Count the values in every part of the ranges, given a group number and the columns of the ranges."""
    by_column: dict[int, list[tuple]] = {}
    for number, (group, column, low, high) in enumerate(ranges):
        first, last = (int(p) for p in _places(np.array([low, high])))
        by_column.setdefault(column, []).append((number, group, low, high, np.int64(first), np.uint64(max(0, (last - first).bit_length() - PART_BITS))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_batches(batches):
            groups = table.column(0).to_numpy()
            found = []
            for place, wanted in enumerate(by_column.values(), 1):
                values = table.column(place).to_numpy()
                ordered = {g: np.sort(values[(groups == g) & ~np.isnan(values)]) for g in {w[1] for w in wanted}}
                for number, group, low, high, first, shift in wanted:
                    inside = ordered[group]
                    inside = inside[np.searchsorted(inside, low):np.searchsorted(inside, high, "right")]
                    if len(inside):
                        part = ((_places(inside) - first).view(np.uint64) >> shift).astype(np.int64)
                        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
                        found.append((np.full(len(cuts) - 1, number), part[cuts[:-1]], np.diff(cuts), inside[cuts[:-1]], inside[cuts[1:] - 1]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["number", "part", "n", "low", "high"])

    return run


def _parts(rows: DataFrame, ranges: list[Range]) -> dict[Range, list[tuple]]:
    """Count, least and largest value of every part of each range, in order."""
    columns = list(dict.fromkeys(f"value_{r[1]}" for r in ranges))
    counted = (rows.select("group", *columns).mapInArrow(_cut(ranges), "number long, part long, n long, low double, high double")
               .groupBy("number", "part").agg(F.sum("n"), F.min("low"), F.max("high")).collect())
    found: dict[Range, list[tuple]] = {}
    for number, _, *part in sorted(counted, key=lambda r: r[:2]):
        found.setdefault(ranges[number], []).append(tuple(part))
    return found


def _settle(parts: list[tuple], rank: int) -> float | tuple[float, float, int]:
    """The value at a rank, or the ends of the part that holds it and the rank there."""
    for n, low, high in parts:
        if rank < n:
            return low if rank == 0 or low == high else high if rank == n - 1 else (low, high, rank)
        rank -= n
    raise ValueError(rank)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: list[str] | None = None,
                    interpolation: str = "linear") -> list[dict]:
    """Exact quantiles of each column (NULL and NaN ignored), per group of ``by``.

    ``linear`` interpolates between closest ranks at position (n-1)q, so q = 0.5 is the
    median with the mean of the two middle values for even n; ``nearest`` returns the
    smallest value whose share of values at or below it is at least q.  Returns one dict
    per (group, column, prob) with keys of ``by`` plus column, prob, n and value; a group
    without a value in a column has none for it.
    """
    by = list(by or [])
    keys = [tuple(r) for r in df.select(*[F.col(b) for b in by]).distinct().collect()] if by else [()]
    if not keys:
        return []
    values = [F.col(c).cast("double").alias(f"value_{i}") for i, c in enumerate(columns)]
    rows = df.select(*[F.col(b).alias(f"key_{i}") for i, b in enumerate(by)], *values)
    if by:
        types = [df.select(F.col(b)).dtypes[0][1] for b in by]
        numbers = df.sparkSession.createDataFrame([(*key, i) for i, key in enumerate(keys)],
                                                  ", ".join([*(f"own_{i} {t}" for i, t in enumerate(types)), "group int"]))
        rows = rows.join(F.broadcast(numbers), [F.col(f"key_{i}").eqNullSafe(F.col(f"own_{i}")) for i in range(len(by))])
    else:
        rows = rows.withColumn("group", F.lit(0))

    wanted, found = [], {}
    whole = [(g, c, -math.inf, math.inf) for g in range(len(keys)) for c in range(len(columns))]
    for (g, c, *_), parts in _parts(rows, whole).items():
        n = sum(p[0] for p in parts)
        for q in probs:
            ranks, share = _target_ranks(n, q, interpolation)
            wanted.append(({**dict(zip(by, keys[g])), "column": columns[c], "prob": q, "n": n}, [((g, c), r) for r in ranks], float(share)))
            found.update({((g, c), r): _settle(parts, r) for r in ranks})
    while searched := list(dict.fromkeys((*key, *at[:2]) for (key, _), at in found.items() if isinstance(at, tuple))):
        parts = _parts(rows, searched)
        for (key, rank), at in found.items():
            if isinstance(at, tuple):
                found[key, rank] = _settle(parts[(*key, *at[:2])], at[2])
    out = []
    for row, places, share in wanted:
        low, high = found[places[0]], found[places[-1]]
        out.append({**row, "value": low + (high - low) * share})
    return out


def exact_medians(df: DataFrame, columns: list[str], by: list[str] | None = None) -> list[dict]:
    """Exact medians (mean of the two middle values for even counts)."""
    return exact_quantiles(df, columns, [0.5], by)


def median_map(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Column → exact median over the whole table (None for an all-NULL column)."""
    found = {r["column"]: r["value"] for r in exact_medians(df, columns)}
    return {c: found.get(c) for c in columns}


def approx_quantile_exprs(column: str, probs: list[float], accuracy: int = 10_000) -> F.Column:
    """Approximate quantiles whose rank error is at most n / accuracy (one sketch per group,
    merged map-side, so memory stays fixed however large the group is)."""
    return F.percentile_approx(F.col(column).cast("double"), probs, accuracy)
