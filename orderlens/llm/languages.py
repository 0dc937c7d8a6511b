"""Language identification by multilingual mixture inference.

Each language has a table of byte-trigram probabilities, counted over all training texts.  A text is
cut into pieces of ``PIECE`` bytes, each written in one language; expectation-maximisation finds the
share of each language that makes the pieces most likely.  Starting from all languages, the weakest
is dropped as long as the likelihood, less a penalty for each language, gains.

A null text or one without a letter is ``und`` with score 0.  Training rows with a null language
or text are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks

SLOTS = 1 << 16
PIECE = 64
STEPS = 8
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Bytes as the model sees them: lower-case letters, and a blank for all other ASCII."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


def _slots(data: np.ndarray) -> np.ndarray:
    """Slot of the trigram that begins at each byte."""
    s = np.append(_letters()[data], [32, 32]).astype(np.uint32)
    mixed = (s[:-2] * np.uint32(0x9E3779B1)) ^ (s[1:-1] * np.uint32(0x85EBCA77)) ^ (s[2:] * np.uint32(0xC2B2AE3D))
    return (mixed >> np.uint32(16)).astype(np.int64)


def count_trigrams(texts: pa.Array, languages: np.ndarray) -> dict[str, np.ndarray]:
    """Trigram counts of each language in a batch."""
    counts: dict[str, np.ndarray] = {}
    for block in blocks(texts):
        slots = _slots(block.data)
        for i, lang in enumerate(languages[block.first:block.first + block.rows]):
            part = slots[block.offsets[i]:block.offsets[i + 1]]
            if lang is not None and len(part):
                np.add.at(counts.setdefault(lang, np.zeros(SLOTS, np.int64)), part, 1)
    return counts


class LanguageModel:
    """Languages, and the log probability of each trigram slot in each of them."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.array([counts[lang] for lang in self.languages], float).reshape(-1, SLOTS)
        smooth = table + 0.5 * (table.sum(0) + 0.01) / max(table.sum(), 1) * SLOTS ** 0.5
        self.logs = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32).T.copy()

    def shares(self, block: Block) -> np.ndarray:
        """Language shares of each text; a row of zeros for an empty one."""
        sizes = np.diff(block.offsets)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(block.rows), pieces)
        first = np.concatenate([[0], np.cumsum(pieces)])
        starts = block.offsets[text] + (np.arange(len(text)) - first[text]) * PIECE
        if not len(text):
            return np.zeros((block.rows, len(self.languages)))
        logs = np.add.reduceat(self.logs[_slots(block.data)], starts, axis=0).astype(float)
        top = logs.max(1, keepdims=True)
        odds = np.exp(logs - top)
        held = np.flatnonzero(pieces)
        heads = first[held]

        def fit(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            share = active / active.sum(1, keepdims=True)
            for _ in range(STEPS):
                joint = odds * share[text] + 1e-300
                joint /= joint.sum(1, keepdims=True)
                share[held] = np.add.reduceat(joint, heads, axis=0) / pieces[held, None]
                share *= active
                share /= share.sum(1, keepdims=True)
            likely = np.zeros(block.rows)
            likely[held] = np.add.reduceat(np.log((odds * share[text]).sum(1) + 1e-300), heads)
            return share, likely - active.sum(1) * (1 + np.log(np.maximum(pieces, 1)) / 2)

        active = np.ones((block.rows, len(self.languages)))
        share, value = fit(active)
        for _ in range(len(self.languages) - 1):
            fewer = active.copy()
            weakest = np.where(active > 0, share, 2).argmin(1)
            fewer[np.arange(block.rows), weakest] = 0
            single = fewer.sum(1) == 0
            fewer[single] = active[single]
            new, gained = fit(fewer)
            better = gained >= value
            active[better], share[better], value[better] = fewer[better], new[better], gained[better]
        share[pieces == 0] = 0
        return share

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Main language of each text and its share."""
        names, scores = [], []
        for block in blocks(texts):
            share = self.shares(block) if self.languages else np.zeros((block.rows, 1))
            latin = np.zeros(256, bool)
            latin[65:91] = latin[97:123] = True
            plain = block.per_text_bytes(latin[block.data]) > 0
            for i in range(block.rows):
                written = plain[i] or any(c.isalpha() for c in block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                known = written and bool(self.languages)
                names.append(self.languages[int(share[i].argmax())] if known else UNKNOWN)
                scores.append(float(min(1.0, share[i].max())) if known else 0.0)
        return names, np.array(scores)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams over all rows; at most ``SLOTS`` sums for each language come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, counts in count_trigrams(batch.column(0), np.array(batch.column(1).to_pylist(), object)).items():
                total[name] = total.get(name, 0) + counts
        for name, counts in total.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot)), pa.array(slot), pa.array(counts[slot])], names=["lang", "slot", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = (rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))).toPandas()
    tables = {}
    for name, part in found.groupby("lang"):
        tables[name] = np.zeros(SLOTS, np.int64)
        tables[name][part["slot"].to_numpy()] = part["n"].to_numpy()
    return LanguageModel(tables)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text."""
    def run(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(run, "struct<lang: string, score: double>")(text)
