"""Periodic runs: words that repeat over and over within a text, as broken generators and page furniture
leave them.

Squares are caught online.  Every completed block of a power of two words sets a catcher, which waits for
the block to come back a given distance later.  Each appended word completes a suffix of every such length
and is compared with the catcher whose distance fits, so a text of n words takes about log n comparisons a
word.  Distances are dealt so that a run of ``MIN_REPEATS`` periods must hold a whole block and its return.
Squares of the same distance that overlap merge into one run, which then grows to its full extent.

NumPy advances all words of a few megabytes of text at once; texts don't see one another.  Words are compared
by 64-bit hashes.

Null or empty text: no words, no runs, an empty collapsed text.  Each row stands for itself, so repeated rows
give equal results.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_names(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all stretches of ``2 * size`` words from those of ``size``."""
    left = names[:-size]
    return (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (names[size:] ^ (names[size:] >> np.uint64(31)))


def _caught(names: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of ``size`` words that come back, and the distances (``near`` to ``far``)."""
    count = -(-len(names) // size)
    padded = np.zeros(count * size + far + 1, np.uint64)
    padded[:len(names)] = names
    later = np.lib.stride_tricks.sliding_window_view(padded[near:], far - near + 1)[::size][:count]
    block, distance = np.nonzero(later == padded[:count * size:size, None])
    return block * size, distance + near


def _merged(start: np.ndarray, period: np.ndarray, size: int, known: np.ndarray) -> list[tuple[int, int, int]]:
    """Merge squares of one period whose blocks adjoin: first start, last start, period.  Those with a ``known``
    square are left out."""
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    heads = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(start, prepend=0) > size))
    new = ~np.logical_or.reduceat(known[order], heads)
    tails = np.append(heads[1:], len(start)) - 1
    return list(zip(start[heads[new]].tolist(), start[tails[new]].tolist(), period[heads[new]].tolist(), strict=True))


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start, end and smallest period of all runs, by start and period.

    ``words`` are 64-bit hashes; text i has those from ``bounds[i]`` to ``bounds[i + 1]``.  A run has
    ``min_words`` words and ``min_repeats`` periods at least and can't be extended in its text."""
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    longest = int(np.diff(bounds).max(initial=0))
    known_end, known_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    found: dict[tuple[int, int], int] = {}
    size, names = 1, words
    while True:
        near = max(1, -((1 - 2 * size) // (min_repeats - 1)))
        far = -((1 - 4 * size) // (min_repeats - 1)) - 1
        if min_repeats * near > longest:
            break
        if near <= far:
            start, period = _caught(names, size, near, far)
            last = start + period + size - 1
            inside = (last < n) & (text[start] == text[np.minimum(last, n - 1)])
            start, period, last = start[inside], period[inside], last[inside]
            known = (known_end[start] > last) & (period % known_period[start] == 0)
            for first, final, q in _merged(start, period, size, known) if len(start) else []:
                low, high = bounds[text[first]], bounds[text[first] + 1]
                begin, end = max(int(low), first - size), min(int(high), final + 2 * size + q)
                before = np.flatnonzero(words[begin:first] != words[begin + q:first + q])
                after = np.flatnonzero(words[final + size + q:end] != words[final + size:end - q])
                begin = int(begin + before[-1] + 1 if len(before) else begin)
                end = int(final + size + q + after[0] if len(after) else end)
                if end - begin >= max(min_words, min_repeats * q) and (begin, end) not in found:
                    found[begin, end] = q
                    known_end[begin:end], known_period[begin:end] = end, q
        names = _suffix_names(names, size) if len(names) > size else names[:0]
        size *= 2
    return np.array(sorted((s, q, e) for (s, e), q in found.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(block: Block, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs counted from each text's first word, how many each text has, and the texts without repeats."""
    block.split_words()
    runs = find_runs(block.word_hashes(), block.bounds, min_words, min_repeats)
    change = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    text = np.searchsorted(block.bounds, runs[:, 0], "right") - 1
    held = np.bincount(text, minlength=block.rows)
    data = block.data.tobytes()
    texts = []
    for i in range(block.rows):
        words = data[block.offsets[i]:block.offsets[i + 1]].split()
        texts.append(b" ".join(compress(words, kept[block.bounds[i]:block.bounds[i + 1]]) if held[i] else words))
    return np.stack([runs[:, 0] - block.bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]), held, texts


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """Struct of ``runs`` and ``collapsed``.

    ``runs`` has start (number of the word), length and smallest period of each run, by start and period.
    ``collapsed`` is the text with only the first period of each run, its words joined by one space."""
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(block, min_words, min_repeats) for block in blocks(texts)]
        runs = np.concatenate([np.zeros((3, 0), np.int64), *(p[0] for p in parts)], axis=1)
        ends = np.cumsum(np.concatenate([[0], *(p[1] for p in parts)])).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(r) for r in runs], fields=list(_RUN)))
        return pa.StructArray.from_arrays([found, pa.array([t for p in parts for t in p[2]], pa.string())], names=["runs", "collapsed"])

    return F.arrow_udf(collapse, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")(text)


def strongest_run(runs: Column) -> Column:
    """The run with most repeats of its period (ties: smallest start, then period); null if there is none."""
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), stronger)
