"""Toxicity: a convolutional text classifier trained in NumPy.

Each word is the sum of hashed embeddings of the word and of its first letters, so inflected and
compound forms of a known stem are recognised.  Filters over one, two and three words, the largest
value of each over the whole text, and a logistic layer give the score.  One embedding dimension
starts at the class log odds of each feature; training refines everything from there.

Scores are shifted by language so that ``CUT`` is the best threshold in each.  The language is
inferred from the text itself.  Null and empty texts score as low as a text with no known word.

The network is fitted on at most ``max_rows`` labelled texts of each class, chosen by a hash of their id.
The languages come from all texts given, their thresholds from all labelled ones: tasks score the texts and
count the scores in steps of ``STEP``.  Rows with the same id share its labels and count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks, mix
from orderlens.llm.languages import UNKNOWN, LanguageModel, fit_languages

SLOTS = 1 << 16
STEMS = (4, 5, 6)
DIM = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
CUT = 0.7
STEP = 0.01
LIMIT = 30
SEPARATORS = bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
_AHEAD = np.cumsum([0, *WIDTHS])


def _features(block: Block) -> np.ndarray:
    """Embedding slots of each word: of its beginnings, then of all of it."""
    block.split_words(SEPARATORS)
    sums = block.prefix_hashes(lower=True)
    size = block.ends - block.starts
    parts = [block.span_hashes(sums, block.starts, block.starts + np.minimum(size, n)) + np.uint64(n) for n in STEMS]
    parts.append(block.span_hashes(sums, block.starts, block.ends))
    return (mix(np.stack(parts, 1)) % np.uint64(SLOTS)).astype(np.int32)


class ToxicityModel:
    """Weights of the network, and the shift of each language."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embed = rng.normal(0, 0.01, (SLOTS, DIM)).astype(np.float32)
        self.filters = rng.normal(0, 0.1, (sum(WIDTHS), DIM, FILTERS)).astype(np.float32)
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.2
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32)
        self.base = np.float32(-3)
        self.shift: dict[str, float] = {}
        self.languages: LanguageModel | None = None

    def _pool(self, features: np.ndarray, bounds: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest value of every filter in each text, and where it is.  Filters at a text's end see no
        further words; a text without words gets zeros."""
        texts = len(bounds) - 1
        pooled = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32)
        at = np.full(pooled.shape, -1) if places else None
        held = np.flatnonzero(np.diff(bounds))
        if not len(held):
            return pooled, at
        words = self.embed[features].sum(1)
        text = np.repeat(np.arange(texts), np.diff(bounds))
        for w, width in enumerate(WIDTHS):
            value = np.zeros((len(words), FILTERS), np.float32)
            for j in range(width):
                part = words[j:] @ self.filters[_AHEAD[w] + j]
                same = (text[j:] == text[:len(text) - j])[:, None]
                value[:len(words) - j] += part * same
            columns = slice(w * FILTERS, (w + 1) * FILTERS)
            pooled[held, columns] = np.maximum.reduceat(value, bounds[held], axis=0)
            if places:
                for i in held:
                    at[i, columns] = value[bounds[i]:bounds[i + 1]].argmax(0) + bounds[i]
        return pooled, at

    def logits(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.maximum(self._pool(features, bounds)[0] + self.bias, 0) @ self.out + self.base

    def start_from_counts(self, features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> None:
        """Set the first embedding dimension to the log odds of texts with each feature."""
        held = np.zeros((2, SLOTS))
        for i, label in enumerate(toxic):
            held[int(label), np.unique(features[bounds[i]:bounds[i + 1]])] += 1
        rates = (held + 1) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2)
        known = held.sum(0) >= 3
        self.embed[:, 0] = np.where(known, np.clip(np.log(rates[1] / rates[0]), -1, 6), 0) / 4

    def train(self, features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.02) -> None:
        rng = np.random.default_rng(11)
        self.start_from_counts(features, bounds, toxic)
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // batch)):
                cuts = np.concatenate([[0], np.cumsum(bounds[rows + 1] - bounds[rows])])
                part = np.concatenate([features[bounds[i]:bounds[i + 1]] for i in rows])
                self._step(part, cuts, toxic[rows], rate)

    def _step(self, features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        pooled, at = self._pool(features, bounds, places=True)
        active = np.maximum(pooled + self.bias, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.base))) - toxic).astype(np.float32)
        back = error[:, None] * self.out * (active > 0)
        text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
        old = self.filters.copy()
        for w, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                column = w * FILTERS + f
                for j in range(width):
                    place = at[:, column] + j
                    use = (at[:, column] >= 0) & (back[:, column] != 0) & (place < len(text))
                    use[use] = text[place[use]] == np.flatnonzero(use)
                    if use.any():
                        slots = features[place[use]]
                        pull = back[use, column]
                        self.filters[_AHEAD[w] + j, :, f] -= rate * (pull @ self.embed[slots].sum(1)) / len(toxic)
                        np.add.at(self.embed, slots, (-rate * pull[:, None] * old[_AHEAD[w] + j, :, f])[:, None, :])
        self.out -= rate * error @ active
        self.bias -= rate * back.sum(0) / len(toxic)
        self.base -= np.float32(rate * error.sum())

    def calibrate(self, counts: dict[str, np.ndarray], least: int = 30) -> None:
        """Place each language's threshold where errors are fewest, in the middle of the widest gap there.
        ``counts`` has the clean and the toxic texts of each language by step of their score."""
        def best(held: np.ndarray) -> float:
            clean, toxic = held
            wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
            fewest = np.flatnonzero(wrong == wrong.min())
            gap = max(np.split(fewest, np.flatnonzero(np.diff(fewest) > 1) + 1), key=len)
            return float(gap.mean() * STEP - LIMIT)

        self.shift = {UNKNOWN: best(sum(counts.values()))}
        self.shift |= {name: best(held) for name, held in counts.items() if name != UNKNOWN and held.sum(1).min() >= least}

    def raw_scores(self, texts: pa.Array) -> np.ndarray:
        """Scores before they are shifted by language."""
        return np.concatenate([np.zeros(0), *(self.logits(_features(block), block.bounds).astype(float) for block in blocks(texts))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity; at least ``CUT`` means toxic."""
        logits = self.raw_scores(texts)
        names = self.languages.predict(texts)[0]
        shift = np.array([self.shift.get(n, self.shift[UNKNOWN]) for n in names])
        return 1 / (1 + np.exp(-np.clip(logits - shift, -30, 30)) * (1 - CUT) / CUT)


def _score_counts(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> dict[str, np.ndarray]:
    """Clean and toxic texts of each language by step of their score.  Texts are scored where they are;
    only their steps meet the labels."""
    steps = round(2 * LIMIT / STEP)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.clip((model.raw_scores(batch.column(1)) + LIMIT) / STEP, 0, steps - 1).astype(np.int64)
            names = pa.array(model.languages.predict(batch.column(1))[0], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(step)], names=["doc_id", "lang", "step"])

    counts: dict[str, np.ndarray] = {}
    graded = docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, step long")
    for row in graded.join(labels, "doc_id").groupBy("lang", "step", "toxic").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(row["lang"], np.zeros((2, steps), np.int64))[int(row["toxic"]), row["step"]] = row["n"]
    return counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) knows.  Without texts
    of both classes every score is low.  Rows without a text or label are left out."""
    docs = docs.where("text is not null").select("doc_id", "text", "lang")
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = labels.where("toxic").orderBy(order).limit(max_rows).union(labels.where("not toxic").orderBy(order).limit(max_rows))
    drawn = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "toxic"]).orderBy(order, "toxic").toArrow()
    texts, toxic = drawn["text"].combine_chunks(), drawn["toxic"].to_numpy()
    model = ToxicityModel()
    model.languages = fit_languages(docs)
    if toxic.all() or not toxic.any():
        model.shift = {UNKNOWN: 10.0}
        return model
    parts = [(_features(b), b.bounds) for b in blocks(texts)]
    features = np.concatenate([p for p, _ in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
    model.train(features, bounds, toxic)
    model.calibrate(_score_counts(docs, labels, model))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text, 0 to 1."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(run, "double")(text)
