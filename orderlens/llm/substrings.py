"""Substring deduplication: passages that an earlier document already has are removed.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  The hashes of all documents
are counted in Spark: tasks send them, packed by hash range, to the task that owns the range, which
finds each window's smallest document id.  Windows that start in a document with a smaller id are
sent back to their documents, where overlapping ones merge into maximal removal intervals.

A passage that very many documents share doesn't gather in one task: a task first settles repeats
among its own texts and sends one copy of each window.  Two windows are taken as equal if their
64-bit hashes agree within a hash range.

Null or empty text: no words.  Null id: comes after all others, in the order of a hash of the text.  Rows
with the same id don't remove passages from one another, nor do equal texts without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import Block, blocks, covered, mix
from orderlens.llm.storage import id_or_hash

WIDTH = 13
BUCKET_BYTES = 16 << 20
WINDOWS_AT_ONCE = 2_000_000

_PACKED = "bucket int, settled boolean, ids binary, counts binary, hashes binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()),
                           ("counts", pa.binary()), ("hashes", pa.binary())])


def bucket_count(docs: DataFrame, text: str, bucket_bytes: int = BUCKET_BYTES) -> int:
    """An odd number of buckets, none much over ``bucket_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, total // bucket_bytes + 1) | 1


def _pack(bucket: np.ndarray, settled: bool, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: its document ids, the windows of each, and their hashes."""
    order = np.lexsort((ids, bucket))
    bucket, ids, hashes = bucket[order], ids[order], hashes[order]
    rows: list[list] = [[], [], [], [], []]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if start == end:
            continue
        heads = np.flatnonzero(np.diff(ids[start:end], prepend=ids[start] - 1 if ids[start] else 1))
        counts = np.diff(heads, append=end - start).astype(np.uint32)
        for row, value in zip(rows, (int(bucket[start]), settled, ids[start:end][heads].tobytes(), counts.tobytes(),
                                     hashes[start:end].tobytes()), strict=True):
            row.append(value)
    return pa.RecordBatch.from_arrays([pa.array(r, f.type) for r, f in zip(rows, _PACKED_ARROW, strict=True)], schema=_PACKED_ARROW)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document id and hash of every packed window."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    return np.repeat(joined("ids", np.int64), joined("counts", np.uint32)), joined("hashes", np.uint64)


def _settle(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows by hash and id: the places of each window's smallest id, and of those above it
    (once for each document)."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.ones(len(ids), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    smallest = ids[new][np.cumsum(new) - 1] if len(ids) else ids
    other = ids > smallest
    other[1:] &= (ids[1:] != ids[:-1]) | new[1:]
    return order[new], order[other]


def _fingerprint(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            ids, hashes = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            first, above = _settle(ids, hashes)
            owner = ((hashes[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            yield _pack(owner, False, ids[first], hashes[first])
            yield _pack(ids[above] % buckets, True, ids[above], hashes[above])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                block.split_words()
                first, hashes = block.windows(block.word_hashes(), width)
                waiting.append((ids[block.first:block.first + block.rows][block.text_of_word()[first]], hashes))
                if sum(len(h) for _, h in waiting) >= WINDOWS_AT_ONCE:
                    yield from send()
        if waiting:
            yield from send()

    return run


def _compare(buckets: int):
    """Settle the windows of one hash range; what the tasks had settled passes through."""
    def run(table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        out = [table.filter(pa.array(settled)).combine_chunks()] if settled.any() else []
        if not settled.all():
            ids, hashes = _unpack(table.filter(pa.array(~settled)))
            above = _settle(ids, hashes)[1]
            out.append(pa.Table.from_batches([_pack(ids[above] % buckets, True, ids[above], hashes[above])], _PACKED_ARROW))
        return pa.concat_tables([t.cast(_PACKED_ARROW) for t in out])

    return run


def _intervals(first: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge windows that overlap or touch."""
    if not len(first):
        return []
    gaps = np.flatnonzero(np.diff(first) > width)
    return list(zip(first[[0, *(gaps + 1)]].tolist(), (first[[*gaps, len(first) - 1]] + width).tolist(), strict=True))


def _remove(width: int):
    kinds = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                       ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])

    def rows(block: Block, ids: np.ndarray, marks: np.ndarray) -> Iterator[tuple]:
        block.split_words()
        first, hashes = block.windows(block.word_hashes(), width)
        owner = ids[block.text_of_word()[first]]
        marked = first[_among(mix(hashes ^ mix(owner.astype(np.uint64))), marks)] if len(marks) else first[:0]
        gone = covered(marked, width, len(block.starts))
        data = block.data.tobytes()
        cuts = np.searchsorted(marked, block.bounds)
        for i in range(block.rows):
            low, high = block.bounds[i], block.bounds[i + 1]
            words = data[block.offsets[i]:block.offsets[i + 1]].split()
            spans = _intervals(marked[cuts[i]:cuts[i + 1]] - low, width)
            if spans:
                words = compress(words, ~gone[low:high])
            yield int(high - low), sum(e - s for s, e in spans), [{"start": s, "end": e} for s, e in spans], b" ".join(words)

    def run(docs: pa.Table, marked: pa.Table) -> pa.Table:
        marks = np.zeros(0, np.uint64)
        if len(marked):
            owner, hashes = _unpack(marked)
            marks = np.sort(mix(hashes ^ mix(owner.astype(np.uint64))))
        ids = docs["doc_id"].combine_chunks()
        known = docs["order_id"].to_numpy()
        found = [r for b in blocks(docs["text"]) for r in rows(b, known[b.first:b.first + b.rows], marks)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.Table.from_arrays([ids, *(pa.array(list(c), f.type) for c, f in zip(columns, list(kinds)[1:], strict=True))], schema=kinds)

    return run


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals of words (end
    exclusive) and ``kept_text``, the other words joined by one space."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), id_or_hash(F.col(doc_id), F.col(text)).alias("order_id"), F.col(text).alias("text"))
    buckets = bucket_count(rows, "text", bucket_bytes)
    marks = (rows.select("order_id", "text").mapInArrow(_fingerprint(width, buckets), _PACKED)
             .groupBy("bucket").applyInArrow(_compare(buckets), _PACKED))
    owner = F.pmod("order_id", F.lit(buckets)).cast("int")
    return (rows.withColumn("bucket", owner).groupBy("bucket").cogroup(marks.groupBy("bucket"))
            .applyInArrow(_remove(width), "doc_id long, n_words long, n_removed long, "
                          "removed array<struct<start: long, end: long>>, kept_text string"))
