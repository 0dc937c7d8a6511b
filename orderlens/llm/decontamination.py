"""Benchmark decontamination by winnowing.

Of every ``GRAM`` consecutive words of a text a hash is taken, and of every sliding window of
hashes the smallest is kept.  Two texts that share ``WINDOW`` words in a row keep a common hash
there, so joining the kept hashes of documents and benchmark items misses no such document.  Those
found are then searched as a whole: all words in windows that the benchmark has are hits.

Items shorter than a window count as one window; documents are searched for them at every word.

Only built-in functions are used.  Null text: no words, never contaminated.  Null document ids are
kept apart by their texts; null item ids are not reported but still contaminate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import broadcast_if_small, fresh_name, stored

WINDOW = 10
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def _split(text: Column) -> Column:
    """Words of a text in their own case; an empty one may stand first and last."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def words(text: Column) -> Column:
    """Words of a text, A to Z lower-cased; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def word_count(text: Column) -> Column:
    return _let(_split(text), lambda w: F.size(w) - (w[0] == "").cast("int")
                - ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int")).cast("long")


def _with_next(values: Column, places: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of each element and the one ``places`` further; past the end that is null."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, places + 1, F.size(v)), lambda a, b: use(a, b)))


def _grams(hashes: Column, width: int) -> Column:
    """A hash of every ``width`` consecutive words, and of the shorter runs at the end."""
    def whole(h: Column) -> Column:
        grams = h
        for place in range(1, width):
            grams = F.zip_with(grams, F.slice(h, place + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        return grams

    return _let(hashes, whole)


def _smallest(hashes: Column, width: int) -> Column:
    """The least of every ``width`` consecutive hashes."""
    seen = 1
    while seen < width:
        step = min(seen, width - seen)
        hashes = _with_next(hashes, step, F.least)
        seen += step
    return hashes


def fingerprints(text: Column, short: list[int]) -> Column:
    """Kept hashes of a text, and the hashes of all its runs of as many words as ``short`` says.

    Letters of every script are lower-cased here: that can only propose more pairs."""
    hashes = F.transform(_split(text), lambda w: F.xxhash64(F.lower(w)))
    return _let(hashes, lambda h: F.array_distinct(F.concat(
        _smallest(_grams(h, GRAM), WINDOW - GRAM + 1), *(_grams(h, n) for n in short))))


def _windows(w: Column, widths: list[int]) -> Column:
    """Place (from 0), width and hash of all runs of as many words as ``widths`` says."""
    def runs(width: int) -> Column:
        last = F.size(w) - width
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda p: F.struct(p.alias("place"), F.lit(width).alias("width"), F.xxhash64(F.slice(w, p + 1, width)).alias("window")))

    return F.flatten(F.array(*[runs(width) for width in widths]))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that share words with the benchmark: ``doc_id``, ``text_hash``, ``hits`` (places of all hit words)
    and ``items``, one row for each different text of an id."""
    items = stored(benchmark.select(F.col(item_id).alias("item_id"), words(F.col(item_text)).alias("item_words")).where("size(item_words) > 0"), "items")
    n = F.size("item_words")
    short = sorted(r[0] for r in items.where(n < WINDOW).select(n).distinct().collect())
    spaced = F.array_join("item_words", " ")
    own = fingerprints(spaced, [])
    for length in short:
        own = F.when(n == length, F.slice(_grams(F.transform("item_words", lambda w: F.xxhash64(F.lower(w))), length), 1, 1)).otherwise(own)
    prints = broadcast_if_small(stored(items.select(F.explode(own).alias("print")).distinct(), "item-prints"))
    whole = F.least(n, F.lit(WINDOW))
    held = F.explode(_windows(F.col("item_words"), [*short, WINDOW])).alias("held")
    windows = stored(items.select("item_id", whole.alias("whole"), held).where("held.width = whole")
                     .select("item_id", "held.width", "held.window").distinct(), "item-windows")

    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    wanted = broadcast_if_small(stored(keyed.select("doc_id", "text_hash", F.explode(fingerprints(F.col("text"), short)).alias("print"))
                                       .join(prints, "print").select("doc_id", "text_hash").distinct(), "overlap-keys"))
    same = F.col("d.text_hash").eqNullSafe(F.col("p.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
    texts = stored(keyed.alias("d").join(wanted.alias("p"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"]), "overlap-texts")
    # Documents meet the distinct windows first; which items have them is looked up once for each document.
    spread = texts.select("doc_id", "text_hash", words(F.col("text")).alias("w")).select("doc_id", "text_hash", F.inline(_windows(F.col("w"), [*short, WINDOW])))
    distinct = broadcast_if_small(windows.select("width", "window").distinct())
    shared = stored(spread.join(distinct, ["width", "window"]), "shared-windows")
    document = ["doc_id", "text_hash"]
    hits = shared.groupBy(*document).agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("place", F.col("place") + F.col("width") - 1)))).alias("hits"))
    listed = shared.select(*document, "width", "window").distinct().join(windows, ["width", "window"]).groupBy(*document).agg(F.collect_set("item_id").alias("items"))
    both = F.col("h.text_hash").eqNullSafe(F.col("i.text_hash")) & F.col("h.doc_id").eqNullSafe(F.col("i.doc_id"))
    return hits.alias("h").join(listed.alias("i"), both).select("h.doc_id", "h.text_hash", "hits", "items")


def measure_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns: str) -> DataFrame:
    """For each row ``doc_id``, ``n_words``, ``n_hit`` (words in shared windows) and the ``items`` they come from."""
    found = stored(find_overlaps(docs, benchmark, doc_id, text, **columns), "overlaps")
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                          word_count(F.col(text)).alias("n_words"))
    same = F.col("d.text_hash").eqNullSafe(F.col("f.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
    return counted.alias("d").join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs``, unchanged, that share no window with the benchmark."""
    key = fresh_name(docs, "overlap")
    found = stored(find_overlaps(docs, benchmark, doc_id, text, **columns).select(F.struct("doc_id", "text_hash").alias(key)), "overlaps")
    return docs.join(broadcast_if_small(found), F.xxhash64(F.col(text)).eqNullSafe(F.col(f"{key}.text_hash"))
                     & F.col(doc_id).eqNullSafe(F.col(f"{key}.doc_id")), "left_anti")
