"""Mixing sources to target weights by Pareto order sampling.

Sources share a budget of words by weight, none above ``max_repeats`` times its own size.  Within
a source, longer texts are preferred: each text expects ``scale * preference`` copies, at most
``max_repeats``.  Its whole copies are certain.  For the fractional rest, texts are ranked by the
odds of a random number over the odds of their inclusion (Pareto order sampling), and the first
ones are taken until the source's words are used up; one more text then closes the gap.

All randomness is a hash of the row, so reruns agree.  The ranking is cut through a histogram of
ranks, so a source of any size is never sorted in one task.  Null text: size 0.  Null source: a
source of its own, last in order.  Repeated rows are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import fresh_name, stored

BLANKS = r"[\x20\x09-\x0D]+"
RANK_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), BLANKS)
    ends = F.transform(F.array(parts), lambda w: F.size(w) - (w[0] == "").cast("int")
                       - ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int"))
    return ends[0].cast("long")


def _levels(shares: DataFrame, keys: list[str]) -> DataFrame:
    """Share ``total`` out by ``weight`` so that no row gets more than ``room``: each row gets
    ``least(room, level * weight)``; returns ``level`` for each of ``keys``."""
    order = Window.partitionBy(*keys).orderBy(F.col("room") / F.col("weight"), "name")
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    tried = shares.select(*keys, "room", "weight", F.row_number().over(order).alias("at"),
                          ((F.col("total") - full) / rest).alias("level"))
    fits = F.col("level") * F.col("weight") <= F.col("room")
    return tried.groupBy(*keys).agg(
        F.coalesce(F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("at"))), F.lit(float("inf"))).alias("level"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Target words of each row of ``sizes`` (source, source_size).

    Sources by code point, null last, take ``weights`` in turn and share out ``share`` times all
    words; what a source can't take (over ``max_repeats`` its size) goes to the others by weight."""
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    shares = sizes.select(
        "source", "source_size", F.lit(0).alias("all"), F.coalesce("source", F.lit("")).alias("name"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("room"),
        (F.sum("source_size").over(everything) * share).alias("total"))
    level = _levels(shares.where("room > 0"), ["all"])
    return shares.join(level, "all", "left").select(
        "source", "source_size",
        F.when(F.col("room") > 0, F.least("room", F.col("level") * F.col("weight"))).otherwise(F.lit(0.0)).alias("target"))


def _preference(size: Column) -> Column:
    """Longer texts are preferred, a little: 1 plus an eighth for each doubling of the words."""
    return 1 + F.floor(F.log2(size + 1)) / 8


def _chances(size: Column, level: Column, key: Column, max_repeats: float) -> tuple[Column, Column]:
    """Certain copies of a text, and its Pareto rank (0 to 1; 2 if nothing is left to chance)."""
    expected = F.least(F.lit(float(max_repeats)), level * _preference(size))
    whole = F.floor(expected + 1e-9)
    part = expected - whole
    draw = (F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) * (1 - part) / part
    return whole.cast("long"), F.when(part > 1e-9, odds / (1 + odds)).otherwise(F.lit(2.0))


def row_key(doc_id: Column, source: Column, size: Column) -> Column:
    return F.xxhash64(doc_id.cast("string"), source, size)


def plan_mix(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             max_repeats: float = 2) -> DataFrame:
    """What decides each row's copies, one row for each source.  ``sized``: key, source, size."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")

    tier = F.floor(F.log2(F.col("size") + 1))
    tiers = (sized.where("size > 0").groupBy("source", tier.alias("name"))
             .agg(F.sum("size").alias("words"), F.first(_preference(F.col("size"))).alias("liking"))
             .join(targets.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")))
             .select("source", "name", F.col("target").alias("total"), (F.col("words") * max_repeats).alias("room"),
                     (F.col("words") * F.col("liking")).alias("weight")))
    levels = _levels(tiers, ["source"]).withColumnRenamed("source", "of")
    plan = stored(targets.join(levels, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-levels")

    def ranked(plan: DataFrame) -> DataFrame:
        whole, rank = _chances(F.col("size"), F.col("level"), F.col("key"), max_repeats)
        return sized.where("size > 0").join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumns(
            {"whole": whole, "rank": rank, "bucket": F.least(F.floor(rank * RANK_BUCKETS), F.lit(RANK_BUCKETS))})

    by_rank = Window.partitionBy("source").orderBy("bucket")
    buckets = stored(
        ranked(plan).groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain"), F.first("target").alias("target"))
        .select("source", "bucket", F.sum("words").over(by_rank).alias("upto"), "words",
                (F.first("target").over(Window.partitionBy("source")) - F.sum("certain").over(Window.partitionBy("source"))).alias("left")), "mix-ranks")
    # The first bucket that the remaining words don't cover is cut inside.
    edge = (buckets.where((F.col("upto") > F.col("left")) | (F.col("bucket") == RANK_BUCKETS)).groupBy("source")
            .agg(F.min("bucket").alias("edge"), F.min_by(F.col("left") - F.col("upto") + F.col("words"), "bucket").alias("left")))
    last = buckets.groupBy("source").agg(F.max("upto").alias("upto"), F.first("left").alias("rest"))
    edge = stored(
        last.alias("l").join(edge.alias("e"), F.col("l.source").eqNullSafe(F.col("e.source")), "left")
        .select("l.source", F.coalesce("edge", F.lit(RANK_BUCKETS)).alias("edge"),
                F.coalesce("left", F.col("rest") - F.col("upto")).alias("left")), "mix-edges")
    plan = stored(plan.join(edge.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-plan")

    inside = ranked(plan).where("bucket = edge and rank < 2").withColumn(
        "used", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    cut = inside.where("used <= left").groupBy("source").agg(F.max("rank").alias("cut"), F.max("used").alias("used"))
    plan = stored(
        plan.join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", "level", F.coalesce("cut", F.col("edge") / RANK_BUCKETS).alias("cut"),
                (F.col("left") - F.coalesce("used", F.lit(0))).alias("gap")), "mix-cuts")
    miss = F.abs(F.col("gap") - F.col("size"))
    closing = ranked(plan).where((F.col("rank") > F.col("cut")) & (F.col("rank") < 2) & (miss < F.col("gap"))).groupBy("source").agg(
        F.min_by("key", F.struct(miss, "rank", "key")).alias("closing"))
    return stored(plan.join(closing.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "gap"), "mix-plan")


def copies(size: Column, key: Column, plan: Column, max_repeats: float = 2) -> Column:
    """Copies of a text that the mix takes, given its source's row of the plan."""
    whole, rank = _chances(size, plan["level"], key, max_repeats)
    drawn = (rank <= plan["cut"]) | F.coalesce(plan["closing"] == key, F.lit(False))
    return whole + drawn.cast("long")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  **settings) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as the mix takes it.  Texts without words,
    which no budget counts, are left out."""
    size, key, plan = (fresh_name(docs, n) for n in ("mix_size", "mix_key", "mix_plan"))
    sized = docs.withColumn(size, word_count(F.col(text))).withColumn(key, row_key(F.col(doc_id), F.col(source), F.col(size)))
    narrow = stored(sized.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size")), "mix-sizes")
    by_source = plan_mix(narrow, **settings)
    taken = copies(F.col(size), F.col(key), F.col(plan), settings.get("max_repeats", 2))
    return (sized.where(F.col(size) > 0)
            .join(by_source.select(F.struct(*by_source.columns).alias(plan)), F.col(source).eqNullSafe(F.col(f"{plan}.source")))
            .withColumn(size, F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*docs.columns))
