"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before it.  Spark counts the word pairs of the trusted texts
and turns the counts into weights of pairs and single words, such that the log probability of a text is
the sum of the weights of all its pairs and words; those never seen weigh nothing.  So texts are scored
by a join with the weights, by hashed pair or word and in shards of the hash range.  Tasks hold the
``FREQUENT`` most frequent entries themselves and send only the rest to the shards.

A word is a run of letters and digits or one of other signs, in lower case.  Characters of scripts
written without blanks are words of their own, and long runs are read in pieces, so that a long
unknown run costs more than a short one.

One part in ``FOLDS`` of the trusted texts is not counted.  Perplexities above a high quantile of these
texts, of the same language and about the same length, are rejected; where there are fewer than
``LEAST`` of them, the quantile of all lengths, then of all languages counts.  Null language: a language of its own.
Null text or one without words: the mean perplexity, and kept.  Without trusted texts everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks
from orderlens.llm.storage import broadcast_if_small, stored
from orderlens.llm.substrings import bucket_count

PIECE = 16
FREQUENT = 1 << 20
PAIRS_AT_ONCE = 2_000_000
FOLDS = 5
LEAST = 30
START, STOP = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
SHORT = np.uint64((1 << 40) - 1)

_ASKED = "bucket int, texts binary, counts binary, grams binary, sums binary"
_ASKED_ARROW = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("texts", "counts", "grams", "sums"))])
_SUMS = pa.schema([("row", pa.int64()), ("weight", pa.float64()), ("words", pa.int64())])


def _kinds() -> np.ndarray:
    """0 for blanks, 1 for letters, digits and all beyond ASCII, 2 for other signs."""
    table = np.full(256, 2, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[48:58] = table[65:91] = table[97:123] = table[128:] = 1
    return table


def _split(block: Block) -> None:
    """Set the words of a block."""
    kind = _kinds()[block.data]
    start = np.append(True, kind[1:] != kind[:-1])[:len(kind)] | (block.data >= 0xE3)
    start[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    edges = np.flatnonzero(start)
    word = kind[edges] > 0
    starts, ends = edges[word], np.append(edges[1:], len(kind))[:len(edges)][word]
    pieces = -(-(ends - starts) // PIECE)
    skipped = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    block.starts = np.repeat(starts, pieces) + skipped * PIECE
    block.ends = np.minimum(block.starts + PIECE, np.repeat(ends, pieces))
    block.bounds = np.searchsorted(block.starts, block.offsets)


def _sequence(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word before and word of each prediction; the last of a text is ``STOP``."""
    _split(block)
    sizes = np.diff(block.bounds)
    sizes = sizes + (sizes > 0)
    last = np.cumsum(sizes)
    held = sizes > 0
    word = np.full(sizes.sum(), STOP)
    inner = np.ones(len(word), bool)
    inner[last[held] - 1] = False
    word[inner] = block.word_hashes(lower=True)
    before = np.append(START, word[:-1])[:len(word)]
    before[(last - sizes)[held]] = START
    return np.repeat(np.arange(block.rows), sizes), before, word


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ word


def _pair_column() -> Column:
    return (F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))).bitwiseXOR(F.col("word"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of the texts of a task, added up."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def send() -> Iterator[pa.RecordBatch]:
        before, word = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        _, first, n = np.unique(_pair(before, word), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(n)], names=["before", "word", "n"])

    for batch in batches:
        for block in blocks(batch.column(0)):
            waiting.append(_sequence(block)[1:])
            if sum(len(w) for _, w in waiting) >= PAIRS_AT_ONCE:
                yield from send()
    if waiting:
        yield from send()


def _discount(table: DataFrame, n: str) -> Column:
    """What counts of 1, 2 and more give up to unseen events."""
    found = {r[0]: r[1] for r in table.where(F.col(n) <= 4).groupBy(n).count().collect()}
    held = [max(found.get(k, 0), 1) for k in (1, 2, 3, 4)]
    y = held[0] / (held[0] + 2 * held[1])
    cut = [float(np.clip(k - (k + 1) * y * held[k] / held[k - 1], 0.05, k - 0.05)) for k in (1, 2, 3)]
    return F.when(F.col(n) == 1, cut[0]).when(F.col(n) == 2, cut[1]).otherwise(cut[2])


def fit_model(trusted: DataFrame, text: str = "text") -> tuple[DataFrame, float]:
    """Weights (gram, n, weight) of the pairs and words of all ``trusted`` texts, and the log probability
    of an unknown word, which each word of a text has before weights are added."""
    pairs = stored(trusted.select(text).mapInArrow(_count, "before long, word long, n long")
                   .groupBy("before", "word").agg(F.sum("n").alias("n")), "word-pairs")
    cut = _discount(pairs, "n")
    contexts = stored(pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(cut).alias("left")), "contexts")
    followers = stored(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("held"), F.sum("n").alias("seen")), "followers")
    cut_word = _discount(followers, "held")
    total, left, kinds = followers.agg(F.sum("held"), F.sum(cut_word), F.count(F.lit(1))).first()
    unknown = left / total / (kinds + 1) if total else 1.0
    chances = followers.select("word", "seen", ((F.col("held") - cut_word) / F.lit(total or 1) + unknown).alias("chance"))
    single = contexts.join(chances, F.col("before") == F.col("word"), "full").select(
        F.coalesce("word", "before").alias("gram"), F.coalesce("seen", "total").alias("n"),
        (F.coalesce(F.log(F.col("left") / F.col("total")), F.lit(0.0)) + F.coalesce(F.log(F.col("chance") / unknown), F.lit(0.0))).alias("weight"))
    small = followers.count() <= 1_000_000
    near = F.broadcast if small else lambda table: table
    double = pairs.join(near(chances.drop("seen")), "word").join(near(contexts), "before").select(
        _pair_column().alias("gram"), "n", F.log1p((F.col("n") - cut) / (F.col("left") * F.col("chance"))).alias("weight"))
    return single.union(double).withColumn("weight", F.col("weight").cast("float")), float(np.log(unknown))


def _frequent(weights: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted grams and weights of all entries that occur often enough, and how often that is; at most ``FREQUENT``."""
    level = F.floor(F.log2("n") * 4).alias("level")
    room, least = FREQUENT, None
    for row in sorted(weights.groupBy(level).count().collect(), key=lambda r: -r["level"]):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    if least is None:
        return np.zeros(1, np.uint64), np.zeros(1, np.float32), 0
    held = weights.where(F.floor(F.log2("n") * 4) >= least).select("gram", "weight").toArrow()
    grams = held["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], held["weight"].to_numpy()[order], least


def _ask(known: np.ndarray, weight: np.ndarray, buckets: int):
    """Add up the weights held here; pack the other grams of the texts by the shard that knows them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                own = rows[block.first:block.first + block.rows]
                text, before, word = _sequence(block)
                held = np.flatnonzero(np.diff(block.bounds))
                sizes = np.bincount(text, minlength=block.rows)
                grams = np.concatenate([word, np.full(len(held), START), _pair(before, word)])
                owner = np.concatenate([text, held, text])
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                here = known[at] == grams
                sums = np.bincount(owner[here], weight[at[here]], minlength=block.rows)
                owner, grams = owner[~here], grams[~here]
                bucket = ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket * block.rows + owner, kind="stable")
                bucket, owner, grams = bucket[order], owner[order], grams[order]
                packed = [(int(own[0]) % buckets, own[held].tobytes(), sizes[held].astype(np.int32).tobytes(), b"", sums[held].tobytes())] if len(held) else []
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
                    if start < end:
                        heads = np.flatnonzero(np.diff(owner[start:end], prepend=-1))
                        counts = np.diff(heads, append=end - start).astype(np.int32)
                        short = np.ascontiguousarray(grams[start:end]).view(np.uint8).reshape(-1, 8)[:, :5]
                        packed.append((int(bucket[start]), own[owner[start:end][heads]].tobytes(), counts.tobytes(), short.tobytes(), b""))
                if packed:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*packed, strict=True), _ASKED_ARROW, strict=True)], schema=_ASKED_ARROW)

    return run


def _answer(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """For each text the sum of the weights in one shard, and its number of words where that came along."""
    known = weights["gram"].to_numpy().view(np.uint64) & SHORT
    order = np.argsort(known)
    known, weight = np.append(known[order], ~np.uint64(0)), np.append(weights["weight"].to_numpy()[order], 0)
    rows, sums, words = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
    for texts, counts, grams, held in zip(*(asked[n].to_pylist() for n in ("texts", "counts", "grams", "sums")), strict=True):
        counts = np.frombuffer(counts, np.int32).astype(np.int64)
        rows.append(np.frombuffer(texts, np.int64))
        if held:
            sums.append(np.frombuffer(held, np.float64))
            words.append(counts)
            continue
        full = np.zeros((len(grams) // 5, 8), np.uint8)
        full[:, :5] = np.frombuffer(grams, np.uint8).reshape(-1, 5)
        full = full.view(np.uint64).ravel()
        at = np.searchsorted(known, full)
        sums.append(np.add.reduceat(np.where(known[at] == full, weight[at], 0), np.cumsum(counts) - counts, dtype=float))
        words.append(np.zeros(len(counts), np.int64))
    found = [np.concatenate(x) for x in (rows, sums, words)]
    kept = (found[1] != 0) | (found[2] > 0)
    return pa.Table.from_arrays([pa.array(x[kept]) for x in found], schema=_SUMS)


def perplexities(docs: DataFrame, weights: DataFrame, unknown: float) -> DataFrame:
    """Row (a hash of id and text), ``words`` and ``perplexity`` of every text of ``docs`` (row, text) with words.
    Equal rows are added up, which changes neither."""
    known, weight, least = _frequent(weights)
    buckets = bucket_count(docs, "text")
    asked = docs.mapInArrow(_ask(known, weight, buckets), _ASKED)
    rest = weights.where(F.floor(F.log2("n") * 4) < least) if least else weights
    owner = F.shiftright(F.shiftrightunsigned("gram", 32) * buckets, 32).cast("int")
    return (asked.groupBy("bucket").cogroup(rest.select(owner.alias("bucket"), "gram", "weight").groupBy("bucket"))
            .applyInArrow(_answer, "row long, weight double, words long")
            .groupBy("row").agg(F.sum("weight").alias("weight"), F.sum("words").alias("words"))
            .select("row", "words", F.exp(-F.col("weight") / F.col("words") - unknown).alias("perplexity")))


def score_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.05) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang): ``doc_id``, ``perplexity``, the ``threshold`` of its
    language and length (``slack`` times the quantile of trusted texts that were not counted) and ``kept``."""
    ids = broadcast_if_small(stored(trusted_ids.select("doc_id").where("doc_id is not null").distinct(), "trusted-ids"))
    row, spare = F.xxhash64("doc_id", "text").alias("row"), F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    weights, unknown = fit_model(docs.join(ids, "doc_id", "left_semi").where(~spare))
    weights = stored(weights, "weights")
    found = perplexities(docs.select(row, "text"), weights, unknown)
    size = F.floor(F.log10(F.coalesce("words", F.lit(1)))).alias("size")
    scored = stored(docs.select("doc_id", "lang", row, spare.alias("spare")).join(found, "row", "left")
                    .select("doc_id", "lang", "spare", size, "perplexity"), "perplexities")
    trusted = scored.join(ids, "doc_id", "left_semi").where("perplexity is not null")
    at = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold")
    apart = trusted.where("spare")
    average, overall = (apart if not apart.isEmpty() else trusted).agg(F.exp(F.avg(F.log("perplexity"))), at).first()
    limits = stored(apart.rollup("lang", "size").agg(at, F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level")).where(F.col("n") >= LEAST), "limits")
    by_size = F.broadcast(limits.where("level = 0").select(F.col("lang").alias("of"), F.col("size").alias("of_size"), F.col("threshold").alias("nearest")))
    by_lang = F.broadcast(limits.where("level = 1").select(F.col("lang").alias("in"), F.col("threshold").alias("wider")))
    threshold = F.coalesce("nearest", "wider", F.lit(overall).cast("double"))
    return (scored.join(by_size, F.col("lang").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")), "left")
            .join(by_lang, F.col("lang").eqNullSafe(F.col("in")), "left")
            .select("doc_id", "lang", F.coalesce("perplexity", F.lit(average).cast("double")).alias("perplexity"), threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept")))
