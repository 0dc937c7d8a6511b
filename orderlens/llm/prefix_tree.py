"""Prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Identical conversations collapse into one weighted sequence first, so the tree is built from distinct
sequences however often each occurs.  A sequence that is a proper prefix of another is found by an anti-join;
the others are the leaves.  Weights are then added up over the prefixes of every sequence.

A prefix is known by a 128-bit hash that runs over its turns, so no text is shuffled.  Sums are pre-aggregated
by the tasks, and the ids that end at one node are listed in pieces and hashed as they stream by: neither a
common opening nor a conversation that a third of all rows repeat is gathered in memory.

Null role or text: empty.  Null or empty list of turns: the conversation ends at the root.  Null id: counted,
but neither a smallest member nor listed among the ends.  Each row is a conversation, also if ids repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

IDS_IN_PIECE = 100_000
ROOT = b""


def prefix_path(turns: Column) -> Column:
    """For an array of turns (role, text): array of ``node``, the key of each prefix, and ``chars``, the code
    points of all its texts."""
    def hashed(lists: pa.Array) -> pa.Array:
        parts = lists.flatten()
        roles, texts = (pc.fill_null(pc.struct_field(parts, [i]).cast(pa.string()), "") for i in (0, 1))
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_pylist()
        pairs, nodes, chars, ends = zip(roles, texts, strict=True), [], [], [0]
        for size in sizes:
            node, total = ROOT, 0
            for _ in range(size):
                role, text = (part.as_py() for part in next(pairs))
                total += len(text)
                node = hashlib.blake2b(b"%b%d %b%b" % (node, len(role), role.encode(), text.encode()), digest_size=16).digest()
                nodes.append(node)
                chars.append(total)
            ends.append(len(nodes))
        path = pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(chars, pa.int64())], names=["node", "chars"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), path)

    return F.arrow_udf(hashed, "array<struct<node: binary, chars: bigint>>")(turns)


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node into pieces of text."""
    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "first_id": ids[0], "ids": ",".join(map(str, ids))}], _PIECES)

    node, ids = None, []
    for batch in batches:
        for own, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if ids and (own != node or len(ids) == IDS_IN_PIECE):
                yield piece()
                ids = []
            node = own
            ids.append(conv_id)
    if ids:
        yield piece()


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, one after another."""
    node, digest = None, None
    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            if digest is None or own != node:
                if digest is not None:
                    yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])


_PIECES = pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())])


def _end_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node."""
    ids = ended.where("conv_id is not null").select("node", "conv_id")
    pieces = (ids.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_list_ids, "node binary, first_id long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first_id")
            .mapInArrow(_digest_pieces, "node binary, ends_sha256 string"))


def _prefixes(sequences: DataFrame, *values: str) -> DataFrame:
    """A row for every prefix of every sequence, from the root on: its depth, node and parent, ``before`` (code
    points up to its last turn) and ``total`` (those of the whole sequence)."""
    at = lambda depth: F.get("path", depth - 1)
    steps = F.transform(F.sequence(F.lit(0), F.size("path")), lambda depth: F.struct(
        depth.alias("depth"), F.coalesce(at(depth)["node"], F.lit(ROOT)).alias("node"),
        F.when(depth > 0, F.coalesce(at(depth - 1)["node"], F.lit(ROOT))).alias("parent"),
        F.coalesce(at(depth - 1)["chars"], F.lit(0)).alias("before")))
    total = F.coalesce(at(F.size("path"))["chars"], F.lit(0)).alias("total")
    return sequences.select(total, *values, F.inline(steps))


def prefix_tree(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``node`` and ``parent`` are keys (the root's parent is null).  ``conv_id`` is the smallest id that begins
    so, ``depth`` the number of turns, ``n_convs`` how many begin so, ``n_children`` its continuations by one
    turn, ``n_leaves`` the nodes without any in its subtree.  ``saved_chars`` are the code points that the
    subtree saves by holding each shared turn once.  ``ends_sha256`` stands for the ids that end here."""
    ended = stored(conversations.select(F.col(conv_id).cast("long").alias("conv_id"), prefix_path(F.col(turns)).alias("path"))
                   .withColumn("path", F.coalesce("path", F.array().cast("array<struct<node: binary, chars: bigint>>")))
                   .withColumn("node", F.when(F.size("path") > 0, F.get("path", F.size("path") - 1)["node"]).otherwise(F.lit(ROOT))), "conversations")
    weighted = ended.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"))
    # Numbered in the order of their ids, so the first sequence through a node has its smallest id.
    sequences = stored(weighted.orderBy(F.asc_nulls_last("conv_id")).withColumn("number", F.monotonically_increasing_id()), "sequences")

    inner = _prefixes(sequences).where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("number", F.lit(1).alias("leaf"))
    nodes = stored(_prefixes(sequences.drop("node").join(leaves, "number", "left"), "conv_id", "weight", "leaf", "number")
                   .groupBy("node", "parent", "depth", "before")
                   .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
                        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("chars"), F.min("number").alias("number")), "nodes")

    # The first sequence through a node owns it, and then owns the rest of its path too: the tree holds each
    # turn once, with its owner.
    owned = nodes.groupBy("number").agg(F.min("before").alias("own_before"))
    held = (_prefixes(sequences.drop("node").join(owned, "number"), "own_before").groupBy("node")
            .agg(F.sum(F.col("total") - F.greatest("before", "own_before")).alias("held")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(held, "node").join(children, "node", "left").join(_end_digests(ended), "node", "left")
    return full.join(parents, "parent", "left").select(
        "node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (F.col("chars") - F.col("held")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
