"""Feature drift: has incoming data moved away from what the models were trained on?

A profile holds the bins of every feature in the baseline and their shares.  It is small, can be saved with a
model, and is compared with any later table by the population stability index (PSI): 0 for equal shares; above
about 0.2 a model is usually worth retraining.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlens.operators.quantiles import exact_quantiles

DECILES = [i / 10 for i in range(1, 10)]
LEAST_SHARE = 0.0001
MISSING = "missing"


@dataclass
class FeatureProfile:
    """Bin edges of numeric features, the shares of all bins, and the means of numeric features."""
    edges: dict[str, list[float]]
    shares: dict[str, dict[str, float]]
    means: dict[str, float | None]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "profile string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureProfile:
        return cls(**json.loads(spark.read.text(path).first()[0]))


def _level(feature: str, flags: str) -> Column:
    """The level of a feature that is flagged 1."""
    held = F.filter(F.map_entries(flags), lambda e: e["key"].startswith(f"{feature}_") & (e["value"] == 1))
    return F.get(held, F.lit(0))["key"]


def profile(rows: DataFrame, edges: dict[str, list[float]], levels: list[str], flags: str = "level_flags") -> FeatureProfile:
    """Shares of the rows by bin: a number's bin is how many edges lie below it, a level is its own bin."""
    bins = {c: sum(((F.col(c) > e).cast("int") for e in cuts), F.lit(0)).cast("string") for c, cuts in edges.items()}
    bins = {c: F.when(F.col(c).isNotNull(), b) for c, b in bins.items()} | {c: _level(c, flags) for c in levels}
    told = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(b, F.lit(MISSING)).alias("bin")) for c, b in bins.items()])))
    counts: dict[str, dict[str, int]] = {c: {} for c in bins}
    for r in told.groupBy("feature", "bin").count().collect():
        counts[r["feature"]][r["bin"]] = r["count"]
    means = rows.agg(*[F.avg(c).alias(c) for c in edges]).first().asDict() if edges else {}
    return FeatureProfile(edges, {c: {b: n / sum(held.values()) for b, n in held.items()} for c, held in counts.items()}, means)


def fit_profile(rows: DataFrame, numeric: list[str], levels: list[str], flags: str = "level_flags") -> FeatureProfile:
    """Profile of a baseline; numbers are binned at its deciles."""
    edges: dict[str, list[float]] = {c: [] for c in numeric}
    for q in exact_quantiles(rows, numeric, DECILES, interpolation="nearest"):
        edges[q["column"]].append(q["value"])
    return profile(rows, edges, levels, flags)


def stability_index(baseline: dict[str, float], current: dict[str, float]) -> float:
    pairs = [(max(current.get(b, 0.0), LEAST_SHARE), max(baseline.get(b, 0.0), LEAST_SHARE)) for b in {*baseline, *current}]
    return math.fsum((a - b) * math.log(a / b) for a, b in pairs)


def feature_drift(baseline: FeatureProfile, rows: DataFrame, flags: str = "level_flags") -> DataFrame:
    """PSI and both means of every feature of the profile."""
    levels = [c for c in baseline.shares if c not in baseline.edges]
    now = profile(rows, baseline.edges, levels, flags)
    found = [(c, baseline.means.get(c), now.means.get(c), stability_index(baseline.shares[c], now.shares[c])) for c in baseline.shares]
    return rows.sparkSession.createDataFrame(found, "feature string, baseline_mean double, current_mean double, psi double")
