"""The corpus queries over whole tables against plain Python versions, and the pipeline from end to end."""

import hashlib
import os
import re
from collections import Counter

import pytest

import corpus_pipeline
from orderlens.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def kept_parts(parts, width):
    """For each id, which elements are in no window that also starts in an earlier document."""
    first = {}
    for i in sorted(parts):
        for at in range(len(parts[i]) - width + 1):
            first.setdefault(parts[i][at:at + width], i)
    gone = {i: {p for at in range(len(x) - width + 1) if first[x[at:at + width]] < i for p in range(at, at + width)} for i, x in parts.items()}
    return {i: [p for p in range(len(x)) if p not in gone[i]] for i, x in parts.items()}


def test_repeated_passages(spark, folder, texts):
    words = {i: tuple(WORDS.findall(t)) for i, t in texts.items()}
    kept = kept_parts(words, 13)
    want = {(i, len(w), len(w) - len(kept[i]), sha(" ".join(w[p] for p in kept[i]))) for i, w in words.items()}
    assert set(map(tuple, queries.repeated_passages(spark, folder).collect())) == want


def test_repeated_bytes(spark, folder, texts):
    data = {i: t.encode() for i, t in texts.items()}
    kept = kept_parts(data, 50)
    spans = {i: sum(p not in s and (p == 0 or p - 1 in s) for p in range(len(data[i]))) for i, s in ((i, set(k)) for i, k in kept.items())}
    want = {(i, len(b), len(b) - len(kept[i]), spans[i], sha(bytes(b[p] for p in kept[i]))) for i, b in data.items()}
    assert set(map(tuple, queries.repeated_bytes(spark, folder).collect())) == want


def test_benchmark_overlap(spark, folder, texts):
    windows = {}
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        w = ITEM_WORDS.findall((text or "").translate(LOWER))
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(item))
    want = set()
    for i, text in texts.items():
        w, hit, items = ITEM_WORDS.findall(text.translate(LOWER)), set(), set()
        for width in {len(k) for k in windows}:
            for at in range(len(w) - width + 1):
                if found := windows.get(tuple(w[at:at + width])):
                    hit.update(range(at, at + width))
                    items |= found
        want.add((i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert set(map(tuple, queries.benchmark_overlap(spark, folder).collect())) == want


def test_text_statistics_of_documents(spark, folder, texts):
    for r in queries.outlier_verdicts(spark, folder).collect():
        w, lines = WORDS.findall(texts[r["doc_id"]]), [x for x in texts[r["doc_id"]].split("\n") if WORDS.search(x)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {p for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for p in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r["base_failed"] and r["kept"])


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        w = WORDS.findall(text.translate(LOWER))
        sets[i] = set(zip(w, w[1:])) or {tuple(w)} - {()}
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder).collect()} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, folder).where("held_out and lang_pred <> 'und'").collect() if docs[r["doc_id"]]]
    assert len(found) > 100 and sum(docs[r["doc_id"]] == r["lang_pred"] for r in found) > 0.95 * len(found)
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [(labels[r["doc_id"]], r["predicted"]) for r in queries.document_toxicity(spark, folder).where("held_out").collect() if labels.get(r["doc_id"]) is not None]
    assert len(scored) > 100 and sum(a == b for a, b in scored) > 0.95 * len(scored)


def test_pipeline(spark, folder, texts):
    shards = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in shards} <= set(texts) and len(shards) > 50
    contaminated = {r["doc_id"] for r in queries.benchmark_overlap(spark, folder).where("contaminated").collect()}
    failed = {r["doc_id"] for r in queries.outlier_verdicts(spark, folder).where("not kept").collect()}
    assert not {r["doc_id"] for r in shards} & (contaminated | failed)
    assert len({r["text"] for r in shards}) == len({r["doc_id"] for r in shards})  # one document of each group of copies
    for shard in range(corpus_pipeline.SHARDS):
        slots = sorted(r["slot"] for r in shards if r["shard"] == shard)
        assert slots == list(range(len(slots)))
