"""Corpus operators against plain Python versions on small texts, with nulls, empty and repeated rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (components, decontamination, languages, mixing, near_duplicates, outliers, perplexity,
                           private_data, sharding, substrings, toxicity)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, Size int"


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with copies, edited copies, a shared passage and odd texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghinorst", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(25, 120))) for _ in range(60)]
    passage = " ".join(pick.choices(vocabulary, k=20))
    for i in range(5):
        texts.append(texts[i])
        words = texts[i + 5].split()
        words[3] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{texts[i + 10]} {passage}\n{texts[i + 15]}")
    texts += [None, "", "  \t ", "one", "Two words", "été " * 30, "x" * 5000, passage]
    return [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3 if i % 7 else 0], None, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORDS.findall(text or "")


def test_removed_passages_equal_a_direct_search(docs, rows):
    first = {}
    for i, text, *_ in rows:
        for at in range(len(words(text)) - 12):
            first.setdefault(tuple(words(text)[at:at + 13]), i)
    expected = {}
    for i, text, *_ in rows:
        w = words(text)
        gone = {p for at in range(len(w) - 12) if first[tuple(w[at:at + 13])] < i for p in range(at, at + 13)}
        expected[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substrings.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 100


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, width):
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[at:at + width]) for at in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, width=width).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_documents_with_shared_or_missing_ids_are_told_apart(spark):
    """Made-up texts: an id that a copy shares with another text, copies without ids, and a repeated row."""
    first, second, third, fourth = (" ".join(f"{c}{i}" for i in range(30)) for c in "abcd")
    rows = [(1, first), (2, first), (2, second), (None, third), (None, third), (None, second + " end"), (7, fourth), (7, fourth)]
    kept = near_duplicates.distinct_documents(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_key string"))
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted(r["text"][0] for r in kept.collect()) == ["a", "b", "c", "d"]


def test_passages_are_removed_from_rows_without_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"{passage} one"), (None, f"two {passage}"), (None, f"three {passage}"), (None, " ".join(passage.split()[::-1])), (None, "x " + " ".join(passage.split()[::-1]))]
    kept = [r["kept_text"] for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {f"{passage} one", "two", "three"} <= set(kept)
    assert sum(len(k.split()) for k in kept) == 21 + 1 + 1 + 21  # the reversed passage stays in one of the last two


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    """Many edited copies of one text, so that lists are longer than the pairwise limit."""
    monkeypatch.setattr(near_duplicates, "PAIRED_LIST", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    pick = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(40):
        copy = base[:]
        for at in pick.sample(range(150), pick.randint(2, 9)):
            copy[at] = f"e{pick.random()}"
        texts.append(copy)
    sets = [{(a, b) for a, b in zip(t, t[1:])} for t in texts]
    root = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(frame, width=2).collect()}
    assert found == dict(enumerate(root))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(31)}, 100: 100, 101: 100}


def test_contaminated_words(spark, docs, rows):
    passage = rows[-1][1]
    items = spark.createDataFrame([(1, passage.upper()), (2, "Two, WORDS"), (3, None), (4, "never seen here")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.measure_contamination(docs, items).collect()}
    with_passage = {i for i, t, *_ in rows if t and passage in t}
    assert {i for i, r in found.items() if 1 in r["items"]} == with_passage and len(with_passage) == 6
    assert all(found[i]["n_hit"] >= 20 for i in with_passage)
    assert [r["n_hit"] for r in found.values() if 2 in r["items"]] == [2]
    assert decontamination.clean_documents(docs, items).columns == docs.columns


def test_mix_meets_its_targets(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).withColumn("key", mixing.row_key(F.col("doc_id"), F.col("source"), F.col("size")))
    assert {r["doc_id"]: r["size"] for r in sized.collect()} == {i: len(words(t)) for i, t, *_ in rows}
    plan = {r["source"]: r["target"] for r in mixing.plan_mix(sized).collect()}
    total = sum(len(words(t)) for _, t, *_ in rows)
    assert sum(plan.values()) == pytest.approx(1.5 * total)
    taken = dict.fromkeys(plan, 0)
    for r in mixing.mix_documents(docs).collect():
        taken[r["source"]] += len(words(r["text"]))
    for source, target in plan.items():
        assert taken[source] == pytest.approx(target, rel=0.05)


def test_shards_are_even_and_gapless(docs, rows):
    found = sharding.assign_shards(docs, 4).collect()
    assert len(found) == len(rows)
    held = [[r for r in found if r["shard"] == s] for s in range(4)]
    sizes = [sum(len((r["text"] or "").encode()) + 8 for r in part) for part in held]
    assert max(sizes) - min(sizes) <= 2 * 5008
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in held)


def test_splitters_divide_a_full_range(spark):
    keyed = spark.range(4000).select(F.when(F.col("id") < 3000, F.col("id") % 50).otherwise(F.col("id") * 1000).alias("key"), F.lit(1).alias("size"))
    cuts = sharding.choose_splitters(keyed, 20)
    held = keyed.groupBy(sharding._range_of(F.col("key"), cuts).alias("r")).count().collect()
    assert max(r["count"] for r in held) <= 600


def test_large_keys_divide_a_full_range(spark):
    """Keys that a double can't tell apart."""
    top = 9_066_766_773_024_957_440
    keyed = spark.createDataFrame([(top + i, 1000 if i < 3 else 1) for i in (1, 2, 2, 3, 9)] + [(i, 1) for i in range(50)], "key long, size long")
    cuts = sharding.choose_splitters(keyed, 8)
    held = keyed.where("size = 1000").select("key", sharding._range_of(F.col("key"), cuts).alias("r")).distinct().collect()
    assert len({r["r"] for r in held}) == 2


def test_text_statistics(spark):
    text = "a b # c\nsame line\nsame line\n\n" + "one two three four five six seven eight " * 2
    row = spark.createDataFrame([(text,), (None,)], "text string").select(outliers.text_statistics(F.col("text")).alias("s")).collect()
    assert row[0]["s"].asDict() == {"n_words": 24, "word_chars": 84, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 16, "n_upper": 0}
    assert set(row[1]["s"].asDict().values()) == {0}


def test_text_statistics_equal_a_direct_count(spark):
    """Several hundred made-up texts in one batch, many of few words and with lines that return."""
    pick = random.Random(9)
    texts = ["".join(pick.choices(["a", "b c", "#", "é", "\n", "\n", " ", "\t", "x y z x y z x y "], k=pick.randint(0, 40))) for _ in range(400)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    for r in frame.select("text", outliers.text_statistics(F.col("text")).alias("s")).collect():
        w, lines = words(r["text"]), [line for line in r["text"].split("\n") if words(line)]
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {p for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for p in range(i, i + 8)}
        assert r["s"].asDict() == {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": r["text"].count("#"), "n_upper": 0,
                                   "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_outliers_are_rejected_and_prose_is_kept(spark, rows):
    prose = [t for _, t, *_ in rows[:60]] * 5
    odd = [" ".join(f"{w}$$$" for w in t.split()) for t in prose[:10]]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(prose + odd)], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in outliers.typical_documents(frame).collect()}
    assert kept == set(range(len(prose)))


def test_personal_data(spark):
    """Invented addresses and numbers."""
    text = "mail a.b@x-y.example.com or +1 (212) 555-0100, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111111111111112"
    row = private_data.find_private_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    found = {r["doc_id"]: [(private_data.KINDS[s["kind_at"]], text[s["start"]:s["end"]]) for s in r["base"]] for r in row.collect()}
    assert found == {1: [("email", "a.b@x-y.example.com"), ("phone", "+1 (212) 555-0100"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")], 2: []}


def test_loose_forms_of_personal_data_are_found(spark):
    """Invented numbers and addresses; in a third of the texts they are in loose forms."""
    pick = random.Random(6)
    rows, loose = [], {}
    for i in range(300):
        phone = f"{pick.randint(1, 9)} {pick.randint(200, 999)} 555 {pick.randint(1000, 9999)}"
        name = "".join(pick.choices("abcdefgh", k=6))
        if i % 3:
            rows.append((i, f"Phone: +{phone} or mail {name}@{name}.example.com today. Sold {pick.randint(10**7, 10**8)} on {pick.randint(2000, 2020)}-05-17 there"))
        else:
            loose[i] = [phone, f"{name} (at) {name} (dot) example (dot) com"]
            rows.append((i, f"Phone: {phone} or mail {loose[i][1]} today. Sold {pick.randint(10**7, 10**8)} on {pick.randint(2000, 2020)}-05-17 there"))
    texts = dict(rows)
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(len(found[i]) == 2 and found[i][0] == v[0] and v[1] in found[i][1] for i, v in loose.items()) >= 95
    assert all(len(found[i]) == 2 for i in texts if i not in loose)


def test_credentials_are_found_by_their_looks(spark):
    """Invented keys; in a third of the texts nothing names them."""
    pick = random.Random(7)
    rows, unnamed = [], {}
    for i in range(300):
        key = "".join(pick.choices("0123456789abcdef", k=40))
        if i % 3:
            rows.append((i, f'Here the token = "{key}" was set for run nightly-{pick.randint(2000, 2020)} today'))
        else:
            unnamed[i] = key
            rows.append((i, f"Somebody left {key} in a long-file-name-{pick.randint(2000, 2020)} by mistake"))
    texts = dict(rows)
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] == [key] for i, key in unnamed.items()) >= 95
    assert sum(len(found[i]) == 1 for i in texts) >= 290


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    syllables = {"x": ["ka", "to", "mi"], "y": ["strom", "gelb", "über"]}
    frame = spark.createDataFrame([(" ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(20)), lang) for lang in "xy" * 30], "text string, lang string")
    model = languages.fit_languages(frame)
    found = frame.union(spark.createDataFrame([(None, "und"), ("12 %", "und")], frame.schema)).select("lang", languages.identify(F.col("text"), model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] for r in found)


def test_toxic_words_are_learnt(spark, rows):
    """The toxic word is made up."""
    prose = [t for _, t, *_ in rows[:60]] * 4
    labelled = [(i, t + (" snarfling" if i % 4 == 0 else ""), "en", int(i % 4 == 0)) for i, t in enumerate(prose)]
    frame = spark.createDataFrame(labelled, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    test = spark.createDataFrame([("quiet words here", 0), ("you Snarfling, you", 1), (None, 0), ("", 0)], "text string, toxic int")
    assert all((r["s"] >= toxicity.CUT) == bool(r["toxic"]) for r in test.select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect())


def _pair_chances(texts):
    """Interpolated modified Kneser-Ney in plain Python: P(word | before), None for an unknown word."""
    def cuts(counts):
        n = [max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]

    pairs = Counter(p for t in texts for p in zip(["<", *t.split()], [*t.split(), ">"]))
    held = Counter(b for _, b in pairs)
    cut, cut_word = cuts(pairs.values()), cuts(held.values())
    spare = sum(cut_word[min(n, 3)] for n in held.values()) / len(pairs) / (len(held) + 1)

    def chance(a, b):
        lower = spare + ((held[b] - cut_word[min(held[b], 3)]) / len(pairs) if b in held else 0)
        after = [n for (x, _), n in pairs.items() if x == a]
        left = sum(cut[min(n, 3)] for n in after)
        return (pairs[a, b] - cut[min(pairs[a, b], 3)] + left * lower) / sum(after) if after else lower

    return chance, [*held, None]


def test_toxicity_thresholds_come_from_all_labelled_texts(spark):
    """Both languages and the toxic word are made up; one language has too few toxic texts in the sample."""
    pick = random.Random(8)
    syllables = {"x": ["ka", "to", "mi"], "y": ["strom", "gelb", "horn"]}
    labelled = [(" ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(20)) + (" snarfling" if toxic else ""), lang, toxic)
                for lang, toxic, n in (("x", 1, 65), ("x", 0, 200), ("y", 1, 35), ("y", 0, 100)) for _ in range(n)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"), max_rows=40)
    assert set(model.shift) == {"und", "x", "y"}
    assert frame.where((toxicity.toxicity(F.col("text"), model) >= toxicity.CUT) != (F.col("toxic") == 1)).count() == 0


def test_perplexity_model_is_a_distribution_and_rejects_noise(spark, rows):
    pick = random.Random(2)
    frame = [(i, rows[i][1], "en") for i in range(60)] + [(i, "".join(pick.choices("#$%QXZ9", k=600)), "en") for i in range(60, 65)]
    docs = spark.createDataFrame(frame, "doc_id long, text string, lang string")
    texts = [t for _, t, _ in frame[:50]]
    chance, vocabulary = _pair_chances(texts)
    assert all(abs(sum(chance(a, b) for b in vocabulary) - 1) < 1e-9 for a in ("<", *texts[0].split()[:5], "never"))
    asked = [*texts[:3], *(t for _, t, _ in frame[50:55]), "never seen " + texts[4]]
    model = perplexity.fit_model(docs.where("doc_id < 50"))
    found = {r["row"]: r["perplexity"] for r in perplexity.perplexities(spark.createDataFrame(list(enumerate(asked)), "row long, text string"), *model).collect()}
    for i, text in enumerate(asked):
        w = text.split()
        assert found[i] == pytest.approx(np.exp(-np.mean([np.log(chance(a, b)) for a, b in zip(["<", *w], [*w, ">"])])), rel=1e-4)
    kept = {r["doc_id"] for r in perplexity.score_quality(docs, docs.where("doc_id < 50").select("doc_id")).where("kept").collect()}
    assert kept.isdisjoint(range(60, 65)) and len(kept & set(range(50))) >= 49


def test_known_words_in_senseless_order_are_rejected(spark, monkeypatch):
    """Made-up sentences, in Latin and Cyrillic letters; the last ten texts have the same words, shuffled."""
    monkeypatch.setattr(perplexity, "FREQUENT", 20)
    pick = random.Random(4)
    sentences = [" ".join("".join(pick.choices(letters, k=5)) for _ in range(8)) for letters in ("aeionrst", "абвгдеик") for _ in range(20)]
    texts = [" ".join(pick.choices(sentences, k=12)) for _ in range(100)]
    texts += [" ".join(pick.sample(t.split(), 96)) for t in texts[:10]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in perplexity.score_quality(docs, docs.where("doc_id < 90").select("doc_id")).where("kept").collect()}
    assert kept.isdisjoint(range(100, 110)) and len(kept) >= 98


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    assert substrings.remove_repeats(empty).count() == 0
    assert near_duplicates.distinct_documents(empty).count() == 0
    assert decontamination.clean_documents(empty, items).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert sharding.assign_shards(empty, 3).count() == 0
    assert outliers.typical_documents(empty).count() == 0
    assert private_data.find_private_data(empty).count() == 0
    assert perplexity.score_quality(empty, empty).count() == 0
    model = toxicity.fit_toxicity(empty, empty.withColumn("toxic", F.lit(1)))
    assert empty.select(toxicity.toxicity(F.col("text"), model)).count() == 0
    assert empty.select(languages.identify(F.col("text"), languages.fit_languages(empty))).count() == 0


def test_small_sets_at_the_least_similarity_are_linked(spark):
    # made-up words: each pair of texts differs by as many words as 80 % allows
    rows = []
    for n in range(4, 33):
        for again in range(3):
            words = [f"w{n}x{again}x{i}" for i in range(n)]
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join([*words, *(f"{words[0]}more{i}" for i in range(n // 4))]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_documents_with_scattered_common_shingles_share_no_list(spark):
    # every second hash is in all documents, no two neighbours are
    sketches = [(doc, 400, [1000 * i + (0 if i % 2 else doc + 1) for i in range(32)]) for doc in range(40)]
    frame = spark.createDataFrame(sketches, "doc_id long, n long, sketch array<long>")
    assert near_duplicates._inverted_lists(frame, 80).isEmpty()
