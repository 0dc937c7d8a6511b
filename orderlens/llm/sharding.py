"""Sharding by sampled splitters: shards of near equal bytes.

Rows get a sort key: a hash of their text, then of their id, so equal texts are neighbours and a
group of any size can be cut.  A size-weighted sample of keys gives quantile boundaries; rows are
partitioned by these ranges, and a range that turns out too full is divided again at quantiles of
its own keys.  With the exact bytes of every range known, each row's place in the global order
decides its shard, so shards differ by about one row's bytes however uneven the input.

Only built-in functions are used.  Null text: size of an empty one.  Rows that are equal in key and
id are interchangeable, so their order doesn't matter.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import fresh_name, stored

ROW_BYTES = 8
SAMPLE_PER_RANGE = 64
_DRAW = 1 << 52


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus a fixed cost for each row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def sort_key(text: Column, doc_id: Column) -> Column:
    """64 bits: 44 of the text's hash, then 20 of the id's."""
    low = (1 << 20) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id, F.lit(1)).bitwiseAND(F.lit(low)))


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*(F.lit(s) for s in splitters))
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.array(*(F.lit(s) for s in steps)), F.lit(0),
                       lambda at, step: F.when((at + step <= len(splitters)) & (F.get(bounds, at + step - 1) <= key), at + step).otherwise(at))


def choose_splitters(keyed: DataFrame, ranges: int) -> list[int]:
    """Boundaries of about ``ranges`` ranges of equal bytes.  ``keyed``: key, size.

    As many numbers as there are ranges come to the driver, never rows."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    draw = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(_DRAW)) / float(_DRAW)
    quantiles = [i / ranges for i in range(1, ranges)]

    def cut(rows: DataFrame, at: list[float]) -> list[int]:
        found = rows.agg(F.percentile_approx("key", at, 20 * len(at) + 1000)).first()[0] if at else None
        return list(found or [])

    sample = keyed.where(draw * total < F.col("size") * (ranges * SAMPLE_PER_RANGE))
    splitters = sorted(set(cut(sample, quantiles)))
    full = 3 * total / ranges
    while True:
        held = keyed.groupBy(_range_of(F.col("key"), splitters).alias("range")).agg(
            F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
        more = set()
        for row in held.where((F.col("bytes") > full) & (F.col("low") < F.col("high"))).collect():
            parts = int(row["bytes"] * ranges / total) + 1
            inside = keyed.where(F.col("key").between(row["low"], row["high"]))
            # Quantiles are rounded to doubles; one beside the range would not divide it.
            more |= {k for k in cut(inside, [i / parts for i in range(1, parts)]) if row["low"] < k <= row["high"]} or {row["high"]}
        if not more:
            return splitters
        splitters = sorted({*splitters, *more})


def assign_shards(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id",
                  size: str | None = None, key: str | None = None, range_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in it, gapless from 0).

    ``size`` and ``key`` name columns that already hold ``byte_size`` and ``sort_key``.  Columns
    named shard or slot in ``docs`` give way to the new ones."""
    docs = docs.drop("shard", "slot")
    names = {n: fresh_name(docs, n) for n in ("shard_size", "shard_key", "shard_range", "shard_place", "shard_upto", "shard_before")}
    size_at, key_at, range_at, place, upto, before_at = names.values()
    keyed = docs.withColumns({size_at: F.col(size) if size else byte_size(F.col(text)),
                              key_at: F.col(key) if key else sort_key(F.col(text), F.col(doc_id))})
    narrow = stored(keyed.select(F.col(key_at).alias("key"), F.col(size_at).alias("size"), F.col(doc_id).alias("id")), "shard-keys")
    total = narrow.agg(F.sum("size")).first()[0] or 0
    splitters = choose_splitters(narrow, max(4 * shards, -(-total // range_bytes)))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(
        narrow.groupBy(_range_of(F.col("key"), splitters).alias("range")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select("range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows"))), "shard-ranges")

    def placed(rows: DataFrame, key: str, size: str, id_: str) -> DataFrame:
        """Add the global row number and the shard that the middle byte of each row falls in."""
        order = Window.partitionBy(range_at).orderBy(key, id_)
        within = order.rowsBetween(Window.unboundedPreceding, 0)
        middle = F.col(f"{before_at}.bytes_before") + F.col(upto) - F.col(size) / 2
        spans = ranges.select(F.struct(*ranges.columns).alias(before_at))
        numbered = rows.withColumn(range_at, _range_of(F.col(key), splitters)).withColumns(
            {upto: F.sum(size).over(within), place: F.row_number().over(order)})
        return numbered.join(spans, F.col(range_at) == F.col(f"{before_at}.range")).withColumns(
            {"shard": F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"),
             place: F.col(f"{before_at}.rows_before") + F.col(place) - 1})

    first = stored(placed(narrow, "key", "size", "id").groupBy("shard").agg(F.min(place).alias("first")), "shard-starts")
    starts = {r["shard"]: r["first"] for r in first.collect()}
    start = F.get(F.array(*(F.lit(starts.get(s, 0)).cast("long") for s in range(shards))), F.col("shard"))
    spread = placed(keyed, key_at, size_at, doc_id)
    return spread.select(*docs.columns, "shard", (F.col(place) - start).cast("long").alias("slot"))
