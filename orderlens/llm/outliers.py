"""Quality rules: robust multivariate outliers among text statistics.

``text_statistics`` counts words, symbols, repeated lines and repeated passages of every text.
Two plain rules reject texts that are too short or repeat themselves.  The rest is judged by a
regularised minimum-covariance-determinant (MCD) estimate per language and source: the centre
and covariance of the most concentrated part of each group's transformed statistics; a text too
far from the centre by Mahalanobis distance is an outlier.

All texts take part in the estimates.  They are first added up in the cells of a fixed grid
(counts, sums and cross products), so a group of any size reaches its task as at most 65,536
rows and the concentration steps run on exact sums.

Null text: no words, so the text fails the length rule.  Null language or source: a group of
its own.  Groups under ``min_docs`` texts borrow the estimate of their language, then that of
the corpus; where that is small too, no text is called an outlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks, covered, mix
from orderlens.llm.storage import fresh_name, stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]

# Judged dimensions: log word length, and square roots of symbols, repetition and capitals per
# character or word.  FLOORS are the least standard deviations, GRID the cells per dimension.
DIMENSIONS = 4
FLOORS = np.array([0.08, 0.05, 0.12, 0.08])
GRID = [64, 8, 16, 8]
TOPS = [4.2, 1.0, 1.2, 1.0]


def _repeated_words(block: Block, hashes: np.ndarray, width: int) -> np.ndarray:
    """Words of each text in windows that the same text holds twice or more."""
    first, window = block.windows(hashes, width)
    keys = mix(window ^ mix(block.text_of_word()[first].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return block.per_text(covered(first[twice], width, len(hashes)))


def _repeated_lines(block: Block, sums: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.append(np.flatnonzero(block.data == 10), len(block.data))
    starts = np.union1d(block.offsets[:-1], breaks[:-1] + 1)
    starts = starts[starts < len(block.data)]
    text = np.searchsorted(block.offsets, starts, "right") - 1
    ends = np.minimum(breaks[np.searchsorted(breaks, starts)], block.offsets[text + 1])
    wordy = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, text = starts[wordy], ends[wordy], text[wordy]
    keys = mix(block.span_hashes(sums, starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, kept = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=block.rows) - np.bincount(text[kept], minlength=block.rows)


def _count(texts: pa.Array) -> pa.StructArray:
    symbol, upper = np.zeros(256, bool), np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    upper[65:91] = True
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in COUNTS]
    for block in blocks(texts):
        block.split_words()
        sums = block.prefix_hashes()
        hashes = block.span_hashes(sums, block.starts, block.ends)
        heads = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=heads[1:])
        values = [np.diff(block.bounds), block.per_text(heads[block.ends] - heads[block.starts]),
                  block.per_text_bytes(symbol[block.data]), _repeated_lines(block, sums),
                  _repeated_words(block, hashes, WINDOW), block.per_text_bytes(upper[block.data])]
        for part, value in zip(parts, values, strict=True):
            part.append(value.astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p)) for p in parts], names=COUNTS)


def text_statistics(text: Column) -> Column:
    """Struct of the counts named in ``COUNTS``, all 0 for a null or empty text.

    ``word_chars`` are code points in words, ``n_symbols`` the characters of ``SYMBOLS``,
    ``n_dup_lines`` lines with a word that equal an earlier one, ``n_repeat_words`` words in
    8-word windows found twice or more in the text, ``n_upper`` letters A to Z."""
    def count(texts: pa.Array) -> pa.Array:
        return _count(texts)

    return F.arrow_udf(count, f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")(text)


def base_failed(stats: Column) -> Column:
    """True for texts of under 20 words, or with over 30% of their words in repeated windows."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def _dimensions(stats: Column) -> list[Column]:
    words = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    chars = F.greatest(stats["word_chars"], F.lit(1)).cast("double")
    return [F.log(F.greatest(chars / words, F.lit(1.0))), F.sqrt(stats["n_symbols"] / chars),
            F.sqrt((stats["n_repeat_words"] + stats["n_dup_lines"]) / words), F.sqrt(stats["n_upper"] / chars)]


def _concentrate(count: np.ndarray, sums: np.ndarray, products: np.ndarray, share: float,
                 steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Concentration steps on grid cells: re-estimate from the nearest ``share`` of all texts until
    nothing changes.  Starts at the weighted median, so the outliers don't choose the start."""
    means = sums / count[:, None]
    centre = np.empty(DIMENSIONS)
    for d in range(DIMENSIONS):
        order = np.argsort(means[:, d], kind="stable")
        centre[d] = means[order, d][np.searchsorted(np.cumsum(count[order]), count.sum() / 2)]
    floor = np.diag(FLOORS ** 2)
    spread = 4 * floor
    for _ in range(steps):
        off = means - centre
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
        order = np.argsort(distance, kind="stable")
        before = np.cumsum(count[order]) - count[order]
        part = np.clip((share * count.sum() - before) / count[order], 0, 1)
        total = (part * count[order]).sum()
        new = part @ sums[order] / total
        second = np.tensordot(part, products[order], 1) / total
        spread = second - np.outer(new, new) + floor
        if np.allclose(new, centre, atol=1e-9):
            break
        centre = new
    return centre, spread


def fit_groups(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               share: float = 0.75, min_docs: int = 200) -> DataFrame:
    """MCD estimate of each language and source: ``lang``, ``source``, ``centre`` and ``precision``
    (the inverse covariance, row by row), both null where too few texts exist at any level."""
    stats = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), text_statistics(F.col(text)).alias("s"))
    stats = stats.where(~base_failed(F.col("s")))
    x = [F.col(f"x{d}") for d in range(DIMENSIONS)]
    cell = [F.least(F.lit(n - 1), F.floor(v / top * n)).cast("int").alias(f"c{d}")
            for d, (v, n, top) in enumerate(zip(x, GRID, TOPS, strict=True))]
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    cells = stored(
        stats.select("lang", "source", *(v.alias(f"x{d}") for d, v in enumerate(_dimensions(F.col("s")))))
        .groupBy("lang", "source", *cell)
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(v).alias(f"s{d}") for d, v in enumerate(x)),
             *(F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i, j in pairs)), "outlier-cells")
    sums = ["n", *(f"s{d}" for d in range(DIMENSIONS)), *(f"p{i}{j}" for i, j in pairs)]

    def estimate(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        n = group["n"].to_numpy(float)
        if n.sum() < min_docs:
            return pd.DataFrame({"lang": [key[0]], "source": [key[1]], "centre": [None], "precision": [None]})
        products = np.empty((len(n), DIMENSIONS, DIMENSIONS))
        for i, j in pairs:
            products[:, i, j] = products[:, j, i] = group[f"p{i}{j}"]
        centre, spread = _concentrate(n, group[sums[1:DIMENSIONS + 1]].to_numpy(), products, share)
        return pd.DataFrame({"lang": [key[0]], "source": [key[1]], "centre": [centre],
                             "precision": [np.linalg.inv(spread).ravel()]})

    def level(*keys: str) -> DataFrame:
        """Estimates of the groups by ``keys``; the other key is null."""
        grid = [f"c{d}" for d in range(DIMENSIONS)]
        summed = cells.groupBy(*keys, *grid).agg(*(F.sum(c).alias(c) for c in sums))
        for name in ("lang", "source"):
            if name not in keys:
                summed = summed.withColumn(name, F.lit(None).cast("string"))
        return (summed.groupBy("lang", "source")
                .applyInPandas(estimate, "lang string, source string, centre array<double>, precision array<double>"))

    own, by_lang, whole = level("lang", "source").alias("o"), level("lang").alias("l"), level().alias("w")
    return stored(
        own.join(by_lang, F.col("o.lang").eqNullSafe(F.col("l.lang")), "left")
        .join(whole, F.col("w.source").eqNullSafe(F.lit(None)), "left")
        .select("o.lang", "o.source", *(F.coalesce(f"o.{c}", f"l.{c}", f"w.{c}").alias(c) for c in ("centre", "precision"))),
        "outlier-fits")


def judge(docs: DataFrame, fits: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          cutoff: float = 5.0, verdict: str = "verdict") -> DataFrame:
    """``docs`` with a struct ``verdict``: the counts, ``base_failed``, the Mahalanobis ``distance``
    (null without an estimate) and ``kept``.  ``fits`` has one small row for each language and source."""
    stats, key = fresh_name(docs, "text_counts"), fresh_name(docs, "outlier_fit")
    fit = fits.select(F.struct("lang", "source", "centre", "precision").alias(key))
    scored = docs.withColumn(stats, text_statistics(F.col(text))).join(
        fit, F.col(lang).eqNullSafe(F.col(f"{key}.lang")) & F.col(source).eqNullSafe(F.col(f"{key}.source")), "left")
    s = F.col(stats)
    off = [v - F.col(f"{key}.centre")[d] for d, v in enumerate(_dimensions(s))]
    squared = sum((off[i] * off[j] * F.col(f"{key}.precision")[i * DIMENSIONS + j]
                   for i in range(DIMENSIONS) for j in range(DIMENSIONS)), F.lit(0.0))
    failed = base_failed(s)
    return scored.withColumn(verdict, F.struct(
        *(s[c].alias(c) for c in COUNTS), failed.alias("base_failed"), F.sqrt(squared).alias("distance"),
        (~failed & F.coalesce(squared <= cutoff ** 2, F.lit(True))).alias("kept"))).drop(stats, key)


def typical_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the plain rules and are no outliers."""
    verdict = fresh_name(docs, "verdict")
    judged = judge(docs, fit_groups(docs, **columns), verdict=verdict, **columns)
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)
