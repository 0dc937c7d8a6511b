"""Near-duplicate documents by bottom-k sketches.

A document is the set of its distinct word shingles.  One hash function gives each set a sketch, its
``SKETCH`` smallest hashes.  Inverted lists from neighbouring retained hashes to documents propose
pairs, the bottom-k sketch of a pair's union estimates their Jaccard similarity, and the full sets
confirm it.

What keeps the work in proportion to the input:

- Documents with equal sets are one class, and only its smallest id takes part.
- A list belongs to a run of neighbouring hashes, not to one.  Similar documents share so many that
  some run is in both; others rarely share one, so lists stay short however many documents there are.
- A list of n documents proposes n - 1 links, to the one that shares most with others, which is the
  original rather than an edited copy.  Only lists that are then still in several components go on:
  short ones pair by pair, long ones in blocks of documents that a task compares at once.

Sketches lose a pair at the least similarity with a chance under one in a million.

Null or empty text: an empty set, linked with nothing.  Null id: linked with nothing, component
null, kept.  Rows with the same id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import blocks
from orderlens.llm.components import connected_components
from orderlens.llm.storage import broadcast_if_small, fresh_name, id_or_hash, stored

SKETCH = 40
LEAST_ESTIMATE = 0.4
PARTNERS_AT_ONCE = 1000
BUCKET_WORDS = 2_000_000
PAIRED_LIST = 50
BLOCK_ROWS = 1000


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for block in blocks(texts):
        block.split_words()
        words = block.word_hashes(lower=True)
        counts = np.diff(block.bounds)
        first, hashes = block.windows(words, width)
        cuts = np.searchsorted(first, block.bounds)
        for i, n in enumerate(counts):
            if n >= width:
                values = np.sort(hashes[cuts[i]:cuts[i + 1]] >> np.uint64(1))
                yield values[np.append(True, values[1:] != values[:-1])]
            elif n:
                whole = hashlib.blake2b(words[block.bounds[i]:block.bounds[i + 1]].tobytes(), digest_size=8).digest()
                yield np.frombuffer(whole, np.uint64) >> np.uint64(1)
            else:
                yield words[:0]


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for values in _sets(batch.column(1), width):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                sketches.append(values[:SKETCH].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n", "digest", "sketch"])

    return run


def _confirm(width: int, percent: int):
    """Exact similarity of each ``other`` text with the text of its ``hub``, which is in the same table."""
    def run(table: pa.Table) -> pa.Table:
        hubs, ids = (table[c].to_numpy() for c in ("hub", "doc_id"))
        sets = list(_sets(table["text"], width))
        own: dict[int, list[np.ndarray]] = {}
        for hub, doc, values in zip(hubs, ids, sets, strict=True):
            if hub == doc:
                own.setdefault(hub, []).append(values)
        found = []
        for hub, doc, values in zip(hubs, ids, sets, strict=True):
            for centre in own.get(hub, []) if hub != doc else []:
                both = np.concatenate([centre, values])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if shared and 100 * shared >= percent * (len(both) - shared):
                    found.append((hub, doc))
                    break
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _confirm_blocks(width: int, percent: int):
    """Link all texts of a table that similar pairs connect; only one link for each text is returned."""
    def run(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_numpy(), list(_sets(table["text"], width))
        sizes = np.array([len(v) for v in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = held[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[low:high], column[low:high] - start] = 1
            shared += part @ part.T
        alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        label = ids.copy()
        while True:
            least = np.minimum(label, np.where(alike, label[None, :], np.iinfo(np.int64).max).min(1))
            if (least == label).all():
                return pa.table({"a": pa.array(label[label != ids], pa.int64()), "b": pa.array(ids[label != ids], pa.int64())})
            label = least

    return run


def _linked_blocks(lists: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among documents of long lists (value, doc_id).  Lists that overlap form one cluster, whose
    blocks are compared two at a time."""
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("a"))
    clusters = connected_components(lists.join(heads, "value").select("a", F.col("doc_id").alias("b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (clusters.join(sizes, "component").select("component", F.col("node").alias("doc_id"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).distinct())
    return (texts.join(broadcast_if_small(stored(tasks, "block-texts")), "doc_id").select("component", "low", "high", "doc_id", "text")
            .groupBy("component", "low", "high").applyInArrow(_confirm_blocks(width, percent), "a long, b long"))


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _estimate(a: Column, b: Column) -> Column:
    """Share of the union's bottom-k sketch that both sets hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) among ``pairs`` (hub, hub_n, other, other_n): filtered by the sketches, confirmed on full sets."""
    # The upper half of each hash keeps the order and is enough for an estimate.
    upper = F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int"))
    side = {c: sketches.select(F.col("doc_id").alias(c), upper.alias(f"{c}_sketch")) for c in ("hub", "other")}
    likely = stored(
        pairs.join(side["hub"], "hub").join(side["other"], "other")
        .where(_estimate(F.col("hub_sketch"), F.col("other_sketch")) >= LEAST_ESTIMATE)
        .select("hub", "other", "other_n", "hub_n"), "likely-pairs")
    words = likely.agg(F.sum(F.col("other_n") + F.col("hub_n"))).first()[0] or 0
    buckets = int(max(words // BUCKET_WORDS, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    # A hub with very many partners is repeated in several buckets.
    parts = likely.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PARTNERS_AT_ONCE).alias("parts"))
    bucket = F.pmod(F.xxhash64("hub", F.pmod(F.xxhash64("other"), F.col("parts"))), F.lit(buckets)).cast("int")
    placed = likely.join(parts, "hub").select(bucket.alias("bucket"), "hub", "other")
    needed = placed.select("bucket", "hub", F.explode(F.array("hub", "other")).alias("doc_id")).distinct()
    return (texts.join(broadcast_if_small(stored(needed, "pair-texts")), "doc_id").select("bucket", "hub", "doc_id", "text")
            .groupBy("bucket").applyInArrow(_confirm(width, percent), "a long, b long"))


def _run_length(percent: int) -> int:
    """How many neighbouring hashes of the union two sets of this similarity share somewhere: the hashes that only
    one of them has are too few to cut the shared ones into shorter runs."""
    return 3 if percent >= 80 else 2 if percent >= 70 else 1


def _runs(length: int) -> Column:
    """Every run of so many neighbouring retained hashes, as one number each."""
    starts = F.when(F.size("sketch") >= length, F.sequence(F.lit(1), F.size("sketch") - length + 1))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice("sketch", i, length))), F.array().cast("array<long>"))


def _inverted_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n, shared): each document under its runs of neighbouring retained hashes, those of one
    document left out.  ``shared`` adds up how many documents hold each of its runs: high for the original of
    many copies."""
    length = _run_length(percent)
    runs = _runs(length)
    if length > 2:  # four shingles and the same with one more in the middle share runs of two only
        runs = F.when(F.col("n") <= 5, F.concat(runs, _runs(2))).otherwise(runs)
    postings = sketches.withColumn("runs", runs).select("doc_id", "n", F.size("runs").alias("all"), F.explode("runs").alias("value"))
    common = postings.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    # A hash without a match spoils up to ``length`` runs.  Small sets are in their sketches whole, so all runs that may
    # be spoilt and one more, the rarest first, must include a shared one: lists of common phrases aren't needed.
    needed = F.when((F.col("n") > 5) & (F.col("n") * 100 <= SKETCH * percent), F.floor(F.col("n") * length * (100 - percent) / 100) + 1).otherwise(F.col("all"))
    mine = Window.partitionBy("doc_id")
    return (postings.join(common, "value")
            .withColumn("rank", F.row_number().over(mine.orderBy("held", "value")) + F.col("all") - F.count(F.lit(1)).over(mine))
            .withColumn("shared", F.sum("held").over(mine))
            .where(F.col("rank") <= needed).select("value", "doc_id", "n", "shared"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links of
    at least ``percent`` similarity) and ``kept`` (it is its component's smallest)."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(rows.mapInArrow(_sketch(width), "doc_id long, n long, digest binary, sketch array<long>"), "sketches")
    classes = stored(sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    sketches = stored(sets.join(classes.withColumnRenamed("first", "doc_id"), ["digest", "doc_id"], "left_semi")
                      .select("doc_id", "n", "sketch"), "class-sketches")
    lists = stored(_inverted_lists(sketches, percent), "inverted-lists")

    central = F.max_by(F.struct("doc_id", "n"), F.struct("shared", -F.col("doc_id")))
    hubs = lists.groupBy("value").agg(central.alias("central")).select("value", F.col("central.doc_id").alias("hub"), F.col("central.n").alias("hub_n"))
    to_hub = stored(lists.join(hubs, "value").where((F.col("hub") != F.col("doc_id")) & _sizes_allow(F.col("hub_n"), F.col("n"), percent))
                    .select("hub", "hub_n", F.col("doc_id").alias("other"), F.col("n").alias("other_n")).distinct(), "hub-pairs")
    links = stored(_confirmed(to_hub, sketches, rows, width, percent), "hub-links")
    labels = connected_components(links).withColumnRenamed("node", "doc_id")

    labelled = stored(lists.join(labels, "doc_id", "left").select("value", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")), "labelled-lists")
    mixed = labelled.groupBy("value").agg(F.count(F.lit(1)).alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = stored(labelled.join(mixed.where("low <> high").select("value", "held"), "value"), "open-lists")
    short = open_lists.where(F.col("held") <= PAIRED_LIST)
    rest = (short.select("value", F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"), F.col("component").alias("own")).join(short, "value")
            .where(F.expr("own <> component and hub < doc_id") & _sizes_allow(F.col("hub_n"), F.col("n"), percent))
            .select("hub", "hub_n", F.col("doc_id").alias("other"), F.col("n").alias("other_n")).distinct())
    late = stored(_confirmed(rest, sketches, rows, width, percent)
                  .union(_linked_blocks(open_lists.where(F.col("held") > PAIRED_LIST), rows, width, percent)), "late-links")
    if not late.isEmpty():
        labels = connected_components(links.union(late)).withColumnRenamed("node", "doc_id")

    grouped = classes.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.least(F.coalesce("component", "doc_id"), "doc_id"))
    return (sets.select("doc_id", "n", "digest").join(grouped, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _with_row_key(docs: DataFrame, doc_id: str, text: str, key: str) -> DataFrame:
    """Add a key of its own to every row: the id, or a hash where ids are missing or repeat.  Of rows with the same
    id and text only one stays."""
    own = F.col(doc_id).cast("long")
    again = stored(docs.groupBy(own.alias(key)).agg(F.count(F.lit(1)).alias("rows")).where(F.col(key).isNull() | (F.col("rows") > 1)).select(key), "repeated-ids")
    if again.isEmpty():
        return docs.withColumn(key, own)
    same = own.eqNullSafe(F.col(key))
    unlike = docs.join(broadcast_if_small(again), same, "left_semi").withColumn(key, id_or_hash(F.lit(None), F.struct(own, F.col(text)))).dropDuplicates([key])
    return docs.join(broadcast_if_small(again), same, "left_anti").withColumn(key, own).union(unlike)


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs``, unchanged, without all but the first document of each component.  Rows are told apart
    by id and text, so a different text that shares its id with a copy stays."""
    key, gone = fresh_name(docs, "row_key"), fresh_name(docs, "gone")
    keyed = _with_row_key(docs, doc_id, text, key)
    dropped = stored(near_duplicates(keyed, key, text, **settings).where("not kept").select(F.col("doc_id").alias(gone)), "dropped")
    return keyed.join(broadcast_if_small(dropped), F.col(key) == F.col(gone), "left_anti").drop(key)
