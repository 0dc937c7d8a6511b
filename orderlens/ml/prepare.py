"""Model inputs: feature list, stratified split, train-fitted medians, constant-feature
removal, population scaling, ANOVA F selection and balanced class weights.

Everything fitted is small driver-side state (one number per feature) computed by one or
two distributed aggregations over the train split, and is stored with the model as a
``FeatureSpec``.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderlens.operators.moments import column_moments
from orderlens.operators.quantiles import median_map

LABEL = "is_satisfied"
KEY_COLUMNS = ["order_id", "review_id"]
EXCLUDED = {"is_satisfied", "review_score", "order_id", "review_id", "customer_id", "product_id", "batch_id",
            "file_name", "label", "split", "class_rank", "train_rank", "weight"}
SEED = 42
HASH_BUCKETS = 4096


@dataclass
class FeatureSpec:
    """Ordered feature names, fill values, dropped constants, scaling and selection."""
    names: list[str]
    sources: dict[str, str]                       # feature -> SQL expression over the dataset row
    medians: dict[str, float | None] = field(default_factory=dict)
    constants: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    selected: list[str] | None = None

    @property
    def kept(self) -> list[str]:
        return [n for n in self.names if n not in self.constants]

    @property
    def used(self) -> list[str]:
        return self.selected if self.selected is not None else self.kept

    def over_columns(self) -> "FeatureSpec":
        """The same spec for rows that hold each feature as a column."""
        return replace(self, sources={n: _q(n) for n in self.names})

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpec":
        return cls.from_json(spark.read.text(path).first()[0])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_spec(rows: DataFrame, map_keys: list[str] | None = None) -> FeatureSpec:
    """Every column except label, ids and score, in dataset column order; a map column is
    expanded into one feature per key (sorted), in its place."""
    names, sources = [], {}
    for c, t in rows.dtypes:
        if c in EXCLUDED:
            continue
        if t.startswith("map"):
            # rows of one build have the same keys, so few lists of them are left to take apart
            keys = map_keys if map_keys is not None else sorted(
                {r[0] for r in rows.select(F.map_keys(c).alias("keys")).distinct().select(F.explode("keys")).collect()})
            for k in keys:
                names.append(k)
                sources[k] = f"try_element_at({_q(c)}, '{k}')"
        else:
            names.append(c)
            sources[c] = _q(c)
    return FeatureSpec(names=names, sources=sources)


def raw_features(rows: DataFrame, spec: FeatureSpec, names: list[str] | None = None) -> list[Column]:
    """Feature columns cast to double (unparseable → NULL), named by feature."""
    return [F.expr(f"try_cast({spec.sources[n]} AS DOUBLE)").alias(n) for n in (names or spec.names)]


def with_maps(columns: DataFrame, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``columns``, which holds the features of ``rows`` as columns, with the map columns of ``rows`` put together again."""
    for c, t in rows.dtypes:
        if c not in EXCLUDED and t.startswith("map"):
            keys = [n for n in spec.names if spec.sources[n].startswith(f"try_element_at({_q(c)}, ")]
            columns = columns.withColumn(c, F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*[F.col(_q(k)) for k in keys])))
    return columns


def filled_features(spec: FeatureSpec, names: list[str]) -> list[Column]:
    """Columns of raw features with NULL/NaN replaced by the train medians."""
    out = []
    for n in names:
        c = F.col(_q(n))
        c = F.when(~F.isnan(c), c)
        m = spec.medians.get(n)
        out.append((F.coalesce(c, F.lit(m)) if m is not None else c).alias(n))
    return out


def scaled_features(spec: FeatureSpec, names: list[str]) -> list[Column]:
    """(x - mean) / std over filled features, 0 where std is 0."""
    out = []
    for n in names:
        std = spec.stds.get(n) or 0.0
        x = F.col(_q(n))
        out.append((((x - F.lit(spec.means[n])) / F.lit(std)) if std > 0 else F.lit(0.0)).alias(n))
    return out


# ---------------------------------------------------------------- split

def split_hash(seed: int = SEED, keys: list[str] = KEY_COLUMNS) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k) for k in keys]))


def stratified_split(rows: DataFrame, seed: int = SEED, test: tuple[int, int] = (2, 10),
                     val: tuple[int, int] = (1, 4)) -> DataFrame:
    """60/20/20 split keeping class shares: per class of n rows, n_test = round(n·2/10) and
    n_val = round((n - n_test)/4), halves up; rows ranked by md5('<seed>:<keys>') then keys.

    The within-class rank is built from hash-prefix buckets (the hash order is the bucket
    order): per-(class, bucket) counts give small offset tables and each bucket is ranked in
    its own window partition, so no task holds a whole class.  Adds ``label``, ``split``,
    ``class_rank`` (0-based rank within the class) and ``train_rank``."""
    h = split_hash(seed)
    base = rows.where(F.col(LABEL).isNotNull()).withColumn("_h", h).withColumn(
        "_b", F.conv(F.substring("_h", 1, 3), 16, 10).cast("int")).withColumn("label", F.col(LABEL).cast("int"))
    counts = base.groupBy("label", "_b").agg(F.count("*").alias("_n"))
    wc = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # at most 2 x HASH_BUCKETS rows
    offsets = counts.select("label", "_b", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy("label")).alias("_class_n"))
    w = Window.partitionBy("label", "_b").orderBy("_h", *KEY_COLUMNS)
    ranked = base.join(F.broadcast(offsets), ["label", "_b"]).withColumn(
        "class_rank", F.col("_off") + F.row_number().over(w) - 1)
    n = F.col("_class_n")
    n_test = F.floor((n * test[0] * 2 + test[1]) / (2 * test[1]))
    rest = n - n_test
    n_val = F.floor((rest * val[0] * 2 + val[1]) / (2 * val[1]))
    split = (F.when(F.col("class_rank") < n_test, "test")
             .when(F.col("class_rank") < n_test + n_val, "validation").otherwise("train"))
    return ranked.withColumn("split", split).withColumn(
        "train_rank", F.when(F.col("split") == "train", F.col("class_rank") - n_test - n_val)).drop(
        "_h", "_b", "_off", "_class_n")


# ---------------------------------------------------------------- fitting on train

def fit_spec(split_rows: DataFrame, spec: FeatureSpec) -> tuple[FeatureSpec, DataFrame]:
    """Fit medians, constants, means and population stds on the train split.  Returns the
    fitted spec and the prepared rows (keys, label, split, train_rank, raw features),
    persisted for the fitting passes and the models."""
    prepared = split_rows.select(*KEY_COLUMNS, "label", "split", "train_rank", *raw_features(split_rows, spec))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(F.col("split") == "train")
    spec.medians = median_map(train, spec.names)
    spec.constants, spec.means, spec.stds = {}, {}, {}
    found = column_moments(train, spec.names, spec.medians).get(0, {})
    for n in spec.names:
        if n not in found or found[n].low == found[n].high:
            spec.constants[n] = found[n].low if n in found else None
        else:
            spec.means[n], spec.stds[n] = found[n].mean, math.sqrt(found[n].squares / found[n].n)
    return spec, prepared


def scaled_rows(prepared: DataFrame, spec: FeatureSpec, names: list[str] | None = None) -> DataFrame:
    """keys, label, split, train_rank and the scaled features (one column per feature)."""
    names = names or spec.kept
    filled = prepared.select(*KEY_COLUMNS, "label", "split", "train_rank", *filled_features(spec, names))
    return filled.select(*KEY_COLUMNS, "label", "split", "train_rank", *scaled_features(spec, names))


def anova_f(train_scaled: DataFrame, names: list[str]) -> dict[str, float | None]:
    """One-way ANOVA F of each feature against the binary label (df 1 and n - 2); NULL when
    the within-class variance is 0.  One pass over the rows."""
    counts = {r["label"]: r["count"] for r in train_scaled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return {n: None for n in names}
    per = column_moments(train_scaled, names, dict.fromkeys(names, 0.0), by="label")
    ntot = sum(counts.values())
    out: dict[str, float | None] = {}
    for n in names:
        own = [per[label][n] for label in counts]
        grand = sum(m.n * m.mean for m in own) / ntot
        ssb = sum(m.n * (m.mean - grand) ** 2 for m in own)
        ssw = sum(m.squares for m in own)
        out[n] = (ssb / 1.0) / (ssw / (ntot - 2)) if ssw > 1e-12 * max(1.0, ntot) else None
    return out


def select_top_k(f_scores: dict[str, float | None], names: list[str], k: int = 30) -> list[str]:
    """The k largest F (ties: feature order); NULL F is never selected; result in feature order."""
    ranked = sorted([n for n in names if f_scores.get(n) is not None],
                    key=lambda n: (-f_scores[n], names.index(n)))[:k]
    return [n for n in names if n in set(ranked)]


def balanced_weights(prepared: DataFrame) -> dict[int, tuple[int, float]]:
    """label → (train rows, weight = train rows / (2 × rows of the label))."""
    counts = {r["label"]: r["count"] for r in prepared.where(F.col("split") == "train").groupBy("label").count().collect()}
    n = sum(counts.values())
    return {k: (v, n / (2.0 * v)) for k, v in counts.items()}


# ---------------------------------------------------------------- DuckDB twins

def _split_sql() -> str:
    from orderlens.plans.assemble import FINAL_DATASET_SQL
    return f"""
WITH d AS (SELECT order_id, review_id, is_satisfied::INTEGER AS label FROM ({FINAL_DATASET_SQL})
           WHERE is_satisfied IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('{SEED}:' || order_id || ':' || review_id),
                                   order_id, review_id) - 1 AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM d),
c AS (SELECT *, floor((2 * n + 5) / 10) AS nt FROM r)
SELECT order_id, review_id, label,
       CASE WHEN rk < nt THEN 'test' WHEN rk < nt + floor(((n - nt) * 2 + 4) / 8) THEN 'validation'
            ELSE 'train' END AS split
FROM c"""


STRATIFIED_SPLIT_SQL = _split_sql()

BALANCED_WEIGHTS_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}), t AS (SELECT label FROM s WHERE split = 'train')
SELECT label, count(*) AS rows, (SELECT count(*) FROM t) / (2.0 * count(*)) AS weight FROM t GROUP BY label
"""
