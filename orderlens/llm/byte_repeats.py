"""Suffix-array deduplication: stretches of bytes that an earlier document already has are removed.

A stretch counts from ``LENGTH`` bytes on, wherever it begins.  To compare all of them without sending each byte's
surroundings around, every window of ``LENGTH`` bytes is filed under the ``GRAM`` bytes in it whose hash is
smallest.  Neighbouring windows mostly share those; together they are a context.  Equal windows have equal grams
and so meet in one bucket:

1. Contexts that are equal as a whole are settled by hash: all but the smallest document lose them.  This covers
   the inside of copies and common passages, and tasks settle their own texts first.
2. Where contexts with the same grams differ, which is where copies begin, end or were edited, their text is
   fetched.  Each bucket puts the suffixes of its contexts in order, so that equal windows are neighbours.

The order comes from whole words (``suffixes``): a suffix that begins inside a word is placed by the rest of that
word, then by the rank of what follows.  Grams that a sample of texts shows in many documents come last among the
hashes, so that common phrases don't gather the contexts of a large part of the corpus in one bucket.  The
sample affects speed only.

Null text: empty.  Null id: after all others, in the order of a hash of the text.  Rows with the same id don't
remove anything from one another, nor do equal texts without an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import BLANKS, Block, blocks, mix
from orderlens.llm.storage import LAST_ID, id_or_hash
from orderlens.llm.substrings import bucket_count
from orderlens.llm.suffixes import sort_suffixes

LENGTH = 50
GRAM = 20
BUCKET_BYTES = 6 << 20
CONTEXTS_AT_ONCE = 500_000
SAMPLE_ROWS = 4000
COMMON_ROWS = 20
SLOT_BITS = 22

# Stretches of texts, packed by bucket: the text (id and two bytes of its hash), start, size, and what is known of
# each.  Removed stretches are kept in the bucket of their document.
_STRETCHES = "bucket int, removed boolean, ids binary, prints binary, starts binary, sizes binary, content binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("removed", pa.bool_()), *((c, pa.binary()) for c in ("ids", "prints", "starts", "sizes", "content"))])
_KINDS = {"ids": np.int64, "prints": np.uint16, "starts": np.uint32, "sizes": np.uint32}

Stretches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pack(bucket: np.ndarray, removed: bool, stretches: Stretches, content: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket, its stretches by id; differences of sorted ids compress well."""
    ids, prints, starts, sizes = stretches
    order = np.lexsort((starts, ids, bucket))
    cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1), len(order)] if len(order) else []
    rows = []
    for low, high in zip(cuts, cuts[1:]):
        part = order[low:high]
        held = [np.diff(ids[part], prepend=0), prints[part], starts[part], sizes[part]]
        packed = [v.astype(k).tobytes() for v, k in zip(held, _KINDS.values(), strict=True)]
        known = b"" if content is None else content[part].tobytes() if content.dtype != object else b"".join(content[part])
        rows.append((int(bucket[part[0]]), removed, *packed, known))
    columns = zip(*rows, strict=True) if rows else [[]] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def _unpack(table: pa.Table, removed: bool) -> tuple[Stretches, bytes]:
    table = table.filter(pc.equal(table["removed"], removed))
    ids = [np.cumsum(np.frombuffer(v, np.int64)) for v in table["ids"].to_pylist()]
    prints, starts, sizes = (np.frombuffer(b"".join(table[c].to_pylist()), _KINDS[c]) for c in ("prints", "starts", "sizes"))
    return (np.concatenate([np.zeros(0, np.int64), *ids]), prints, starts.astype(np.int64), sizes.astype(np.int64)), b"".join(table["content"].to_pylist())


def _keep(stretches: Stretches, which: np.ndarray) -> Stretches:
    return tuple(v[which] for v in stretches)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, by doubling."""
    held = 1
    while 2 * held <= width:
        values, held = np.minimum(values[:-held], values[held:]), 2 * held
    return np.minimum(values[:held - width], values[width - held:]) if held < width else values


def _gram_hashes(block: Block, sums: np.ndarray) -> np.ndarray:
    starts = np.arange(max(0, len(block.data) - GRAM + 1))
    return block.span_hashes(sums, starts, starts + GRAM)


def _prints(block: Block, sums: np.ndarray) -> np.ndarray:
    """Two bytes of each text's hash, which tell texts with the same id apart."""
    return (block.span_hashes(sums, block.offsets[:-1], block.offsets[1:]) & np.uint64(0xFFFF)).astype(np.uint16)


def _contexts(block: Block, common: np.ndarray) -> tuple[np.ndarray, Stretches, np.ndarray, np.ndarray]:
    """Text, place and hashes (of the grams, of all bytes) of each context in a block."""
    sums = block.prefix_hashes()
    prints = _prints(block, sums)
    text = np.repeat(np.arange(block.rows, dtype=np.int32), np.diff(block.offsets))
    grams = _gram_hashes(block, sums)
    grams = (grams >> np.uint64(1)) | (common[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
    if len(block.data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, (none, none, none, none), none.astype(np.uint64), none.astype(np.uint64)
    least = _lowest(grams, LENGTH - GRAM + 1)
    whole = text[:len(least)] == text[LENGTH - 1:]
    change = np.flatnonzero((np.diff(least) != 0) | (np.diff(text[:len(least)]) != 0)) + 1
    starts, stops = np.concatenate([[0], change]), np.append(change, len(least))
    stops = np.minimum(stops, block.offsets[text[starts] + 1] - LENGTH + 1)
    real = whole[starts] & (stops > starts)
    starts, stops = starts[real], stops[real]
    # A gram that returns within its windows, as in one repeated letter, gives long contexts; they are cut.
    pieces = -(-(stops - starts) // LENGTH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + within * LENGTH
    ends = np.minimum(starts + LENGTH, np.repeat(stops, pieces)) + LENGTH - 1
    owner = text[starts]
    return owner, (owner, prints[owner], starts - block.offsets[owner], ends - starts), least[starts], block.span_hashes(sums, starts, ends)


def _common_grams(rows: DataFrame, count: int) -> np.ndarray:
    """Hash slots of grams that are in ``COMMON_ROWS`` of about ``SAMPLE_ROWS`` texts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << SLOT_BITS, np.uint16)
        for batch in batches:
            for block in blocks(batch.column(0)):
                slots = (_gram_hashes(block, block.prefix_hashes()) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                text = np.repeat(np.arange(block.rows), np.diff(block.offsets))[:len(slots)]
                once = np.unique(text << SLOT_BITS | slots) & ((1 << SLOT_BITS) - 1)
                held += np.bincount(once, minlength=len(held)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held >= COMMON_ROWS).tobytes()])], names=["slots"])

    sample = rows.select("text").sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=1)
    found = sample.repartition(1).mapInArrow(tally, "slots binary").first()
    return np.frombuffer(found[0], np.uint8) if found else np.zeros((1 << SLOT_BITS) // 8, np.uint8)


def _propose(common: np.ndarray, buckets: int):
    """File all contexts; of those that are equal within a task, only the smallest document's go on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.unpackbits(common).astype(bool)
        waiting: list[tuple] = []

        def send() -> Iterator[pa.RecordBatch]:
            *stretches, grams, whole = (np.concatenate(v) for v in zip(*waiting, strict=True))
            waiting.clear()
            later = _settled(stretches[0], whole ^ mix(grams))
            ids = stretches[0][later]
            yield _pack(ids % buckets, True, _keep(tuple(stretches), later))
            bucket = (mix(grams[~later]) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            known = grams[~later] << np.uint64(32) | whole[~later] >> np.uint64(32)
            yield _pack(bucket.astype(np.int64), False, _keep(tuple(stretches), ~later), known)

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                text, stretches, grams, whole = _contexts(block, slots)
                waiting.append((ids[block.first + text], *stretches[1:], grams, whole))
                if sum(len(w[0]) for w in waiting) >= CONTEXTS_AT_ONCE:
                    yield from send()
        if waiting:
            yield from send()

    return run


def _settled(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows have a key that a smaller id has too."""
    order = np.lexsort((ids, keys))
    heads = np.ones(len(ids), bool)
    heads[1:] = keys[order][1:] != keys[order][:-1]
    later = np.zeros(len(ids), bool)
    if len(ids):
        later[order] = ids[order] > ids[order][heads][np.cumsum(heads) - 1]
    return later


def _compare(buckets: int):
    """Settle equal contexts, and ask for the texts of different ones with the same grams."""
    def run(table: pa.Table) -> pa.Table:
        out = [table.filter(table["removed"])]
        stretches, content = _unpack(table, False)
        if len(stretches[0]):
            ids, keys = stretches[0], np.frombuffer(content, np.uint64)
            later = _settled(ids, keys)
            out.append(pa.Table.from_batches([_pack(ids[later] % buckets, True, _keep(stretches, later))]))
            _, gram = np.unique(keys[~later] >> np.uint64(32), return_inverse=True)
            least, most = np.full(gram.max() + 1, LAST_ID), np.full(gram.max() + 1, -LAST_ID)
            np.minimum.at(least, gram, ids[~later])
            np.maximum.at(most, gram, ids[~later])
            open_ = np.flatnonzero(~later)[(least < most)[gram]]
            owner = np.full(len(open_), table["bucket"][0].as_py(), np.uint32)
            out.append(pa.Table.from_batches([_pack(ids[open_] % buckets, False, _keep(stretches, open_), owner)]))
        return pa.concat_tables(t.cast(_ARROW) for t in out)

    return run


class _Texts:
    """The texts of one bucket, found by id and hash; equal rows share an entry."""

    def __init__(self, docs: pa.Table):
        self.block = next(blocks(docs["text"], limit=1 << 62))
        self.ids = docs["order_id"].to_numpy()
        self.prints = np.concatenate([_prints(part, part.prefix_hashes()) for part in blocks(docs["text"])])
        self.keys, self.first, self.entry = np.unique(self._key(self.ids, self.prints), return_index=True, return_inverse=True)

    @staticmethod
    def _key(ids: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return mix(mix(ids.astype(np.uint64)) + prints.astype(np.uint64))

    def starts(self, stretches: Stretches) -> np.ndarray:
        """Where stretches start among the bytes of all texts."""
        row = self.first[np.searchsorted(self.keys, self._key(*stretches[:2]))]
        return self.block.offsets[row] + stretches[2]

    def runs(self, stretches: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge stretches that overlap or touch: row, start and end among all bytes."""
        return _merge(self.starts(stretches), stretches[3], self.block.offsets)


def _merge(starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of covered bytes within each text: text, start, end."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(starts[order] + sizes[order]) if len(order) else starts
    text = np.searchsorted(offsets, starts, "right") - 1
    head = np.ones(len(starts), bool)
    head[1:] = (starts[1:] > ends[:-1]) | (text[1:] != text[:-1])
    last = np.append(np.flatnonzero(head)[1:], len(starts))[:head.sum()] - 1
    return text[head], starts[head], ends[last]


def _fetch(buckets: int):
    """Merge what is removed so far, and cut out the contexts that buckets ask for."""
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(marks) or not len(docs):
            return _ARROW.empty_table()
        texts = _Texts(docs)
        row, start, end = texts.runs(_unpack(marks, True)[0])
        gone = texts.ids[row], texts.prints[row], start - texts.block.offsets[row], end - start
        asked, owner = _unpack(marks, False)
        data, starts = texts.block.data.tobytes(), texts.starts(asked)
        content = np.empty(len(starts), object)
        content[:] = [data[s:e] for s, e in zip(starts.tolist(), (starts + asked[3]).tolist(), strict=True)]
        return pa.Table.from_batches([_pack(gone[0] % buckets, True, gone), _pack(np.frombuffer(owner, np.uint32).astype(np.int64), False, asked, content)])

    return run


def _window_order(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all windows of ``LENGTH`` bytes within the texts, in the order of the suffixes there."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    stops = np.union1d(np.flatnonzero(blank[data]) + 1, offsets[1:])
    heads = np.concatenate([[0], stops[:-1]])
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip(heads.tolist(), stops.tolist(), strict=True)]
    distinct = sorted(set(words))
    number = {w: i for i, w in enumerate(distinct)}
    word = np.array([number[w] for w in words])

    # Each text is closed by a 0, which is smaller than any word.
    closed = np.searchsorted(offsets[1:], heads, "right")
    symbols = np.zeros(len(words) + len(offsets) - 1, np.int64)
    spot = np.arange(len(words)) + closed
    symbols[spot] = word + 1
    rank = np.empty(len(symbols) + 1, np.int64)
    rank[sort_suffixes(symbols.tolist())] = np.arange(len(symbols))
    rank[-1] = -1

    ends = [w[i:] for w in distinct for i in range(len(w))]
    end_rank = {e: i for i, e in enumerate(sorted(set(ends)))}
    end_ranks = np.array([end_rank[e] for e in ends])
    first_end = np.concatenate([[0], np.cumsum([len(w) for w in distinct])])

    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    windows = np.flatnonzero(room >= LENGTH)
    inside = np.searchsorted(stops, windows, "right")
    return windows[np.lexsort((rank[spot[inside] + 1], end_ranks[first_end[word[inside]] + windows - heads[inside]]))]


def _sort_windows(buckets: int):
    """Find equal windows among the contexts of a bucket by the order of their suffixes."""
    def run(table: pa.Table) -> pa.Table:
        out = [table.filter(table["removed"])]
        stretches, content = _unpack(table, False)
        if len(stretches[0]):
            data, offsets = np.frombuffer(content, np.uint8), np.concatenate([[0], np.cumsum(stretches[3])])
            order = _window_order(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
            windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
            head = np.ones(len(order), bool)
            for at in range(1, len(order), 1 << 16):
                part = slice(at, at + (1 << 16))
                head[part] = (windows[order[part]] != windows[order[at - 1:at - 1 + len(head[part])]]).any(axis=1)
            ids = stretches[0][text]
            smallest = np.minimum.reduceat(ids, np.flatnonzero(head))[np.cumsum(head) - 1]
            later = order[ids > smallest]
            row, start, end = _merge(later, np.full(len(later), LENGTH), offsets)
            owner = _keep(stretches, row)
            gone = owner[0], owner[1], owner[2] + start - offsets[row], end - start
            out.append(pa.Table.from_batches([_pack(gone[0] % buckets, True, gone)]))
        return pa.concat_tables(t.cast(_ARROW) for t in out)

    return run


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _remove(docs: pa.Table, marks: pa.Table) -> pa.Table:
    if not len(docs):
        return _RESULT.empty_table()
    texts = _Texts(docs)
    offsets, data = texts.block.offsets, texts.block.data.tobytes()
    spans: dict[int, list[tuple[int, int]]] = {}
    if len(marks):
        for row, start, end in zip(*(v.tolist() for v in texts.runs(_unpack(marks, True)[0])), strict=True):
            spans.setdefault(row, []).append((start - int(offsets[row]), end - int(offsets[row])))
    rows = []
    for doc_id, at, low, high in zip(docs["doc_id"].to_pylist(), texts.first[texts.entry], offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        gone = spans.get(at, [])
        edges = [0, *(x for span in gone for x in span), high - low]
        kept = b"".join(data[low + a:low + b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append((doc_id, high - low, high - low - len(kept), [{"start": a, "end": b} for a, b in gone], kept))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RESULT, strict=True)], schema=_RESULT)


def remove_byte_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For each row: ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` stretches (end exclusive) and the
    ``kept`` bytes.  These are cut anywhere, also inside a letter of several bytes."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), id_or_hash(F.col(doc_id), F.col(text)).alias("order_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    buckets = bucket_count(rows, "text", bucket_bytes)
    common = _common_grams(rows, docs.count())
    owned = rows.withColumn("bucket", F.pmod("order_id", F.lit(buckets)).cast("int")).groupBy("bucket")
    settled = (rows.select("order_id", "text").mapInArrow(_propose(common, buckets), _STRETCHES)
               .groupBy("bucket").applyInArrow(_compare(buckets), _STRETCHES))
    found = (owned.cogroup(settled.groupBy("bucket")).applyInArrow(_fetch(buckets), _STRETCHES)
             .groupBy("bucket").applyInArrow(_sort_windows(buckets), _STRETCHES))
    return owned.cogroup(found.groupBy("bucket")).applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, "
                                                               "removed array<struct<start: long, end: long>>, kept binary")
