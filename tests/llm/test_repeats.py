"""Repeated bytes, periodic runs and the prefix tree against plain Python versions.  All texts and chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import byte_repeats, prefix_tree, repetitions, suffixes

pick = random.Random(12)


def test_suffixes_are_sorted():
    for n in [*range(12)] * 40 + [200, 500]:
        symbols = pick.choices(range(pick.choice([1, 2, 3, 50])), k=n)
        assert suffixes.sort_suffixes(symbols) == sorted(range(n), key=lambda i: symbols[i:])


def _texts():
    words = ["".join(pick.choices("abcdé", k=pick.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.randint(5, 90))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=30))
    texts += [texts[3], texts[3], f"{texts[4][:100]}{texts[5][-80:]}", f"x{passage}y", f"{texts[6][20:]}{passage}", passage[3:], "日本語" * 40, "本語" + "日本語" * 30]
    return [*texts, "a" * 3000, "b" + "a" * 2500, None, "", "short", "ab" * 25, "ab" * 26, f"{texts[7]}\n{texts[7]}"]


def _without_repeats(rows, length=50):
    """Kept bytes and removed stretches of each (id, text), by looking up every stretch."""
    first, out = {}, []
    for i, text in sorted(rows):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], i)
    for i, text in rows:
        gone = {p for at in range(len(text) - length + 1) if first[text[at:at + length]] < i for p in range(at, at + length)}
        edges = [p for p in range(len(text) + 1) if (p in gone) != (p - 1 in gone)]
        out.append((i, bytes(b for p, b in enumerate(text) if p not in gone), list(zip(edges[::2], edges[1::2]))))
    return out


@pytest.mark.parametrize("common", [2, 1000])
def test_repeated_bytes_equal_a_direct_search(spark, monkeypatch, common):
    monkeypatch.setattr(byte_repeats, "COMMON_ROWS", common)
    rows = list(enumerate(_texts()))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, bucket string").repartition(3)
    found = byte_repeats.remove_byte_repeats(frame, bucket_bytes=2000).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in found}
    want = _without_repeats([(i, (t or "").encode()) for i, t in rows])
    assert got == {i: (kept, gone) for i, kept, gone in want}
    assert sum(r["n_removed"] for r in found) > 3000 and all(r["n_bytes"] == r["n_removed"] + len(r["kept"]) for r in found)


def test_rows_that_share_an_id_or_have_none(spark):
    long, other = "some words that are long enough to count as a repeat, twice", "another text that is also long enough to count as a repeat"
    rows = [(5, long), (5, other), (5, long), (9, other), (None, long), (None, other + "!"), (None, other + "!")]
    got = byte_repeats.remove_byte_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in got)
    assert kept == sorted([(5, long), (5, long), (5, other), (9, ""), (0, ""), (0, "!"), (0, "!")])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_repeats.remove_byte_repeats(empty).count() == 0


def _runs(words, least=6, repeats=4):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(least, repeats * q):
                    found.setdefault((start, end), q)
                start = end - q + 1
    return sorted((s, q, e) for (s, e), q in found.items())


def _looped():
    words = []
    while pick.random() < 0.85:
        period = [pick.choice("abcdefgh"[:pick.choice([1, 2, 8])]) for _ in range(pick.randint(1, 12))]
        words += period * pick.randint(1, 7) + period[:pick.randint(0, len(period))]
    return words


@pytest.mark.parametrize("repeats", [2, 4])
def test_runs_equal_a_direct_search(repeats):
    texts = [_looped() for _ in range(600)]
    bounds = np.cumsum([0, *map(len, texts)])
    words = np.array([hash(w) & 0xFFFFFFFFFFFF for t in texts for w in t], np.uint64)
    found = repetitions.find_runs(words, bounds, min_repeats=repeats).tolist()
    assert found == [[s + at, e + at, q] for at, t in zip(bounds, texts) for s, q, e in _runs(t, repeats=repeats)]


def test_collapsed_texts(spark):
    texts = ["say ha ha ha ha ha ha now", "a b\ta b a\nb a b end", None, " \n", "calm words", "é " * 5000, *[" ".join(_looped()) for _ in range(50)]]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"]: r for r in frame.select("i", repetitions.periodic_runs(F.col("text")).alias("r"), repetitions.strongest_run(F.col("r.runs")).alias("best")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words)
        gone = {p for s, q, e in runs for p in range(s + q, e)}
        assert [tuple(r) for r in found[i]["r"]["runs"]] == [(s, e - s, q) for s, q, e in runs]
        assert found[i]["r"]["collapsed"] == " ".join(w for p, w in enumerate(words) if p not in gone)
        best = min(runs, key=lambda r: (-(r[2] - r[0]) / r[1], r), default=None)
        assert found[i]["best"] == (best and (best[0], best[2] - best[0], best[1]))
    assert found[0]["r"]["collapsed"] == "say ha now"


def test_prefix_tree_equals_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_IN_PIECE", 3)
    turns = [("user", "hi"), ("bot", "hello there"), ("user", None), (None, "ok"), ("user", "")]
    talks = [(i, pick.choices(turns, k=pick.randint(0, 4))) for i in range(80)] + [(i, turns[:2]) for i in range(80, 120)] + [(120, None), (7, turns[:1])]
    frame = spark.createDataFrame(talks, "conv_id long, turns array<struct<role: string, text: string>>")
    members, ends = defaultdict(list), defaultdict(list)
    for i, talk in talks:
        path = tuple((role or "", text or "") for role, text in talk or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
        ends[path].append(i)
    children = Counter(p[:-1] for p in members if p)
    want = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        want.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], sum(p not in children for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), digest))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    found = [tuple(r[c] for c in columns) for r in prefix_tree.prefix_tree(frame).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_prefix_tree_without_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0
