"""Cleaning and encoding operators: imputation, category capping, binning, level flags.

Anything learned from data (medians, top values, levels) is fitted once into small
driver-side state and then applied as literal expressions, so the same state can be
saved and reused by increments and streams.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.operators.quantiles import median_map

def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column over the table (see ``quantiles.exact_quantiles``)."""
    return median_map(df, columns)


def impute_values(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULL (and NaN) in each column by its fill value, keeping the column type."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        v = fills.get(c)
        if v is None:
            out.append(F.col(c))
            continue
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(~F.isnan(col), col)
        out.append(F.coalesce(col, F.lit(v).cast(types[c])).alias(c))
    return df.select(*out)


def impute_constant(df: DataFrame, value: str, columns: list[str]) -> DataFrame:
    """Fill NULL strings with a constant (e.g. 'unknown')."""
    return df.fillna(value, subset=columns)


def fit_level_counts(df: DataFrame, columns: list[str]) -> dict[str, list[tuple[str, int]]]:
    """Row count of every value of each categorical column, in one aggregation; the result has a row
    for each distinct level."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    rows = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("name", "value").count().collect()
    out: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in rows:
        out[r["name"]].append((r["value"], r["count"]))
    for c in out:
        out[c].sort(key=lambda vc: (-vc[1], vc[0]))
    return out


def top_values(counts: list[tuple[str, int]], k: int) -> list[str]:
    """The k most frequent values; ties broken by value ascending."""
    return [v for v, _ in sorted(counts, key=lambda vc: (-vc[1], vc[0]))[:k]]


def cap_categories(c: str, keep: list[str], other: str = "other") -> Column:
    """Values outside ``keep`` become ``other`` (NULL stays NULL)."""
    return F.when(F.col(c).isNull() | F.col(c).isin(keep), F.col(c)).otherwise(F.lit(other))


PRICE_BINS = [("low", 0.0, 50.0), ("medium", 50.0, 150.0), ("high", 150.0, 500.0), ("premium", 500.0, None)]


def price_bin(c: str = "price") -> Column:
    """Right-closed bins (0,50] low, (50,150] medium, (150,500] high, above premium;
    NULL or non-positive gives NULL."""
    x = F.col(c)
    expr = None
    for label, lo, hi in PRICE_BINS:
        cond = (x > lo) if hi is None else ((x > lo) & (x <= hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def price_bin_flags(c: str = "price", prefix: str = "price_bin") -> dict[str, Column]:
    """The four fixed price-bin indicator columns (0/1, all zero outside every bin)."""
    x = F.col(c)
    out = {}
    for label, lo, hi in PRICE_BINS:
        cond = (x > lo) if hi is None else ((x > lo) & (x <= hi))
        out[f"{prefix}_{label}"] = F.coalesce(cond.cast("int"), F.lit(0))
    return out


def level_flags(levels: dict[str, list[str]]) -> Column:
    """map<string,int> with key '<column>_<value>' for every saved level (sorted by key);
    1 for the row's own value, 0 otherwise — an unseen value sets its whole group to 0."""
    keys = sorted(f"{c}_{v}" for c, vals in levels.items() for v in vals)
    if not keys:
        return F.create_map().cast("map<string,int>")
    # One constant array, so the expression is as small for many levels as for few.
    known = F.from_json(F.lit(json.dumps(keys)), "array<string>")
    own = F.array(*[F.concat(F.lit(f"{c}_"), F.coalesce(c, F.lit(""))) for c in levels])
    # The outer transform names the row's own keys, so that they are put together once, not for every level.
    flags = F.transform(F.array(own), lambda held: F.transform(known, lambda key: F.array_contains(held, key).cast("int")))
    return F.map_from_arrays(known, flags[0])


def flag_keys(rows: DataFrame, c: str = "level_flags") -> list[str]:
    """Keys of a flag map, which are the same in every row that one build wrote."""
    first = rows.select(F.map_keys(c)).first()
    return list(first[0]) if first and first[0] else []


def without_keys(c: str = "level_flags") -> Column:
    """The flags of a map alone, one byte each.  Their names take most of a row's space in sorts, shuffles and caches."""
    return F.map_values(c).cast("array<tinyint>")


def with_keys(keys: list[str], c: str = "level_flags") -> Column:
    """The map that ``without_keys`` took apart."""
    return F.map_from_arrays(F.from_json(F.lit(json.dumps(keys)), "array<string>"), F.col(c).cast("array<int>"))
