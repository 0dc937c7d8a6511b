"""Evaluation of binary classifiers from any (label, score, prediction) table.

Metrics are computed from counts, not from MLlib evaluators (which bin the ROC curve and
weight F1 by class).  Cumulative counts along the score axis are built per score-range
bucket (one window partition per bucket) plus the totals of all higher buckets, so no
task ever holds the whole score distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SCORE_BUCKETS = 1024


def stand_in_scores(rows: DataFrame) -> DataFrame:
    """Scores derived from the delivery delay, for checking metrics without a model:
    score = round(1/(1+exp(d/5)), 3) (0.5 when d is NULL), prediction = score > 0.5."""
    d = F.col("delivery_delay_days").cast("double")
    score = F.when(d.isNull(), F.lit(0.5)).otherwise(F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(d / 5.0)), 3))
    return rows.where(F.col("is_satisfied").isNotNull()).select(
        F.col("is_satisfied").cast("int").alias("label"), score.alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   by: list[str] | None = None) -> DataFrame:
    """rows, accuracy, and precision, recall, F1 of class 1 (0 on a zero denominator), per
    group of ``by`` (one aggregation)."""
    by = list(by or [])
    y, p = F.col(label), F.col(prediction)
    agg = scored.groupBy(*by).agg(F.count("*").alias("rows"), F.count_if(y == p).alias("correct"),
                     F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                     F.count_if((y == 1) & (p == 0)).alias("fn"))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(*by, "rows", _ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
                      prec.alias("precision"), rec.alias("recall"),
                      _ratio(2 * prec * rec, prec + rec).alias("f1"))


def _score_counts(scored: DataFrame, label: str, score: str, buckets: int, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score, with the score's range bucket."""
    s = F.col(score).cast("double")
    return (scored.groupBy(*(by or []), s.alias("score")).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                                   F.count_if(F.col(label) == 0).alias("neg"))
            .withColumn("b", F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(F.col("score") * buckets))).cast("int")))


def _descending_cumulative(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Adds cum_pos/cum_neg = counts at scores >= this score (descending order)."""
    by = list(by or [])
    totals = counts.groupBy(*by, "b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    # offsets over the (at most SCORE_BUCKETS per group) bucket totals
    wb = Window.partitionBy(*by).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "b", F.coalesce(F.sum("bp").over(wb), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(wb), F.lit(0)).alias("on"))
    w = Window.partitionBy(*by, "b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return counts.join(F.broadcast(offsets), [*by, "b"]).select(
        *by, "score", "pos", "neg", (F.sum("pos").over(w) + F.col("op")).alias("cum_pos"),
        (F.sum("neg").over(w) + F.col("on")).alias("cum_neg"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = SCORE_BUCKETS,
            by: list[str] | None = None) -> DataFrame:
    """Exact AUC: chance a random positive outscores a random negative, ties count half;
    NULL when a class is absent.  Scores are expected in [0, 1].  One row per group of ``by``."""
    by = list(by or [])
    cum = _descending_cumulative(_score_counts(scored, label, score, buckets, by), by)
    # negatives strictly below a score = all negatives - negatives at or above it
    agg = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg"))).alias("above"),
                  F.sum(F.col("pos").cast("double") * F.col("neg")).alias("ties"))
    n_below = F.col("P").cast("double") * F.col("N") - F.col("above") - F.col("ties")
    auc = (n_below.cast("double") + 0.5 * F.col("ties")) / (F.col("P").cast("double") * F.col("N"))
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score (positive when score >= threshold),
    plus the +infinity point (0, 0); ordered by threshold descending."""
    spark = scored.sparkSession
    cum = _descending_cumulative(_score_counts(scored, label, score, buckets))
    tot = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = tot["P"] or 0, tot["N"] or 0
    rate = lambda c, n: F.coalesce(F.try_divide(F.col(c).cast("double"), F.lit(float(n))), F.lit(0.0))
    curve = cum.select(F.col("score").alias("threshold"), rate("cum_neg", N).alias("fpr"), rate("cum_pos", P).alias("tpr"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(curve).orderBy(F.desc("threshold"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of (label, prediction) over {0,1}², zero cells included."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count("*").alias("n"))
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).alias("n"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                          digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy, macro and weighted averages;
    rounded half-even."""
    y, p = F.col(label), F.col(prediction)
    a = scored.agg(*[F.count_if((y == i) & (p == j)).alias(f"c{i}{j}") for i in (0, 1) for j in (0, 1)])
    c = {(i, j): F.col(f"c{i}{j}") for i in (0, 1) for j in (0, 1)}
    rows = []
    stats = {}
    for k in (0, 1):
        o = 1 - k
        prec = _ratio(c[(k, k)], c[(k, k)] + c[(o, k)])
        rec = _ratio(c[(k, k)], c[(k, k)] + c[(k, o)])
        f1 = _ratio(2 * prec * rec, prec + rec)
        sup = c[(k, k)] + c[(k, o)]
        stats[k] = (prec, rec, f1, sup)
        rows.append(F.struct(F.lit(str(k)).alias("class"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), sup.alias("support")))
    total = c[(0, 0)] + c[(0, 1)] + c[(1, 0)] + c[(1, 1)]
    acc = _ratio(c[(0, 0)] + c[(1, 1)], total)
    rows.append(F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"), total.alias("support")))
    macro = [(stats[0][i] + stats[1][i]) / 2 for i in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("class"), macro[0].alias("precision"), macro[1].alias("recall"),
                         macro[2].alias("f1"), total.alias("support")))
    weighted = [_ratio(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], total) for i in range(3)]
    rows.append(F.struct(F.lit("weighted avg").alias("class"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"), total.alias("support")))
    out = a.select(F.inline(F.array(*rows)))
    return out.select("class", *[F.bround(m, digits).alias(m) for m in ["precision", "recall", "f1"]],
                      F.col("support").cast("bigint").alias("support"))


# ---------------------------------------------------------------- DuckDB twins (stand-in scores)

def _scores_sql() -> str:
    from orderlens.plans.assemble import FINAL_DATASET_SQL
    return f"""SELECT is_satisfied::INTEGER AS label,
  CASE WHEN delivery_delay_days IS NULL THEN 0.5 ELSE round(1.0 / (1.0 + exp(delivery_delay_days / 5.0)), 3) END AS score
FROM ({FINAL_DATASET_SQL}) WHERE is_satisfied IS NOT NULL"""


SCORES_SQL = _scores_sql()

BINARY_METRICS_SQL = f"""
WITH s AS (SELECT label, (score > 0.5)::INTEGER AS p FROM ({SCORES_SQL})),
c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = p) AS ok,
             count(*) FILTER (WHERE label = 1 AND p = 1) AS tp, count(*) FILTER (WHERE label = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND p = 0) AS fn FROM s),
r AS (SELECT rows, coalesce(ok / nullif(rows, 0)::DOUBLE, 0) AS accuracy,
             coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall FROM c)
SELECT rows, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORES_SQL}),
p AS (SELECT score FROM s WHERE label = 1), n AS (SELECT score FROM s WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM p, n)
  / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc
"""

ROC_CURVE_SQL = f"""
WITH s AS ({SCORES_SQL}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM c)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score, coalesce(cn / nullif(t.N, 0)::DOUBLE, 0), coalesce(cp / nullif(t.P, 0)::DOUBLE, 0) FROM cum, t
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT label, (score > 0.5)::INTEGER AS prediction FROM ({SCORES_SQL})),
g AS (SELECT l AS label, p AS prediction FROM (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p))
SELECT g.label::INTEGER AS label, g.prediction::INTEGER AS prediction, count(s.label) AS n
FROM g LEFT JOIN s ON s.label = g.label AND s.prediction = g.prediction GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS (SELECT label, (score > 0.5)::INTEGER AS p FROM ({SCORES_SQL})),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND p = 0) AS c00, count(*) FILTER (WHERE label = 0 AND p = 1) AS c01,
             count(*) FILTER (WHERE label = 1 AND p = 0) AS c10, count(*) FILTER (WHERE label = 1 AND p = 1) AS c11 FROM s),
k AS (
  SELECT '0' AS class, coalesce(c00 / nullif(c00 + c10, 0)::DOUBLE, 0) AS pr, coalesce(c00 / nullif(c00 + c01, 0)::DOUBLE, 0) AS re,
         c00 + c01 AS sup, c00 + c01 + c10 + c11 AS tot, c00 + c11 AS ok FROM c
  UNION ALL
  SELECT '1', coalesce(c11 / nullif(c11 + c01, 0)::DOUBLE, 0), coalesce(c11 / nullif(c11 + c10, 0)::DOUBLE, 0),
         c10 + c11, c00 + c01 + c10 + c11, c00 + c11 FROM c),
kf AS (SELECT *, coalesce(2 * pr * re / nullif(pr + re, 0), 0) AS f1 FROM k)
SELECT class, round_even(pr, 4) AS precision, round_even(re, 4) AS recall, round_even(f1, 4) AS f1, sup::BIGINT AS support FROM kf
UNION ALL SELECT 'accuracy', NULL, NULL, round_even(coalesce(any_value(ok) / nullif(any_value(tot), 0)::DOUBLE, 0), 4), any_value(tot)::BIGINT FROM kf
UNION ALL SELECT 'macro avg', round_even(avg(pr), 4), round_even(avg(re), 4), round_even(avg(f1), 4), any_value(tot)::BIGINT FROM kf
UNION ALL SELECT 'weighted avg', round_even(coalesce(sum(pr * sup) / nullif(any_value(tot), 0), 0), 4),
                 round_even(coalesce(sum(re * sup) / nullif(any_value(tot), 0), 0), 4),
                 round_even(coalesce(sum(f1 * sup) / nullif(any_value(tot), 0), 0), 4), any_value(tot)::BIGINT FROM kf
"""
