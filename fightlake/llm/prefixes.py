"""The tree of conversation beginnings, and what sharing them saves.

Conversations that begin with the same turns share a way down from the root.
Sorted by their turns, they are dealt to blocks in the order in which a walk
through the tree meets them. A block writes its part of the tree as balanced
parentheses, an opening one for each node; a node's subtree lies between its
parenthesis and the one that closes it. Only the nodes above a block's first
and last conversation can reach into other blocks; these are added up apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from fightlake.session import materialize

# Bytes of a turn's digest.
TURN = 16

NODE = (
    "block long, id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ancestors array<binary>"
)


class Parentheses:
    """A tree as balanced parentheses, 1 for opening and 0 for closing.

    `levels` keep the least excess of opening over closing ones in blocks of 1,
    2, 4 and more parentheses, so a search skips blocks that can't hold its end.
    """

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.nodes_before = np.cumsum(bits, dtype=np.int64)
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.levels = [self.excess]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            below = np.append(below, np.iinfo(np.int64).max) if len(below) % 2 else below
            self.levels.append(np.minimum(below[::2], below[1::2]))

    def find_close(self) -> np.ndarray:
        """For each opening parenthesis, the place of the one that closes it."""
        target = self.excess[self.opens]
        place, level = self.opens + 1, np.zeros(len(target), np.int64)
        starts = np.cumsum([0, *map(len, self.levels)])[:-1]
        least = np.concatenate(self.levels)
        # Up, over blocks that stay above the target ...
        while len(above := np.flatnonzero(least[starts[level] + place] >= target)):
            odd = place[above] % 2 == 1
            place[above] = np.where(odd, (place[above] + 1) // 2, place[above] + 1)
            level[above] += odd
        # ... and down to the first parenthesis below it.
        while len(high := np.flatnonzero(level)):
            level[high] -= 1
            place[high] *= 2
            place[high] += least[starts[level[high]] + place[high]] >= target[high]
        return place


def range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of values[first:end] for each pair of bounds; no range is empty."""
    table = [values]
    while 2 ** len(table) <= len(values):
        step = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    power = np.frexp((end - first).astype(float))[1] - 1
    out = np.empty(len(first), values.dtype)
    for p in np.unique(power).tolist():
        here = power == p
        out[here] = np.minimum(table[p][first[here]], table[p][end[here] - 2**p])
    return out


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations share at their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, "<u8", size // 8) != np.frombuffer(b, "<u8", size // 8))
    return int(differ[0]) // 2 if len(differ) else size // TURN


def block_nodes(block: int, rows: list[dict]) -> pa.RecordBatch:
    """The nodes of sorted distinct conversations; `ancestors` is set for those that other blocks may have too."""
    bits, depth, parent, ids, words = bytearray([1]), [0], [-1], [hashlib.md5(b"").digest()], [0]
    path, hashes, before, last_nodes = [0], [hashlib.md5(b"")], b"", []
    for row in rows:
        keys, sizes = row["turns"], row["words"]
        shared = _shared_turns(before, keys)
        bits.extend(bytes(len(path) - 1 - shared))
        del path[shared + 1 :], hashes[shared + 1 :]
        for d in range(shared, len(keys) // TURN):
            digest = hashes[-1].copy()
            digest.update(keys[TURN * d : TURN * (d + 1)])
            parent.append(path[-1])
            path.append(len(depth))
            hashes.append(digest)
            depth.append(d + 1)
            ids.append(digest.digest())
            words.append(sizes[d])
            bits.append(1)
        before = keys
        last_nodes.append(path[-1])
    bits.extend(bytes(len(path)))
    parent, words = np.array(parent), np.array(words, np.int64)
    count = len(parent)

    edge = np.zeros(count, bool)
    for node in (last_nodes[0], last_nodes[-1]):
        while node >= 0:
            edge[node] = True
            node = parent[node]
    tree = Parentheses(np.frombuffer(bits, np.uint8))
    first, end = np.arange(count), tree.nodes_before[tree.find_close()]

    def subtree(values):
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[first]

    ending, smallest = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    ending[last_nodes] = [row["members"] for row in rows]
    smallest[last_nodes] = [row["conv_id"] for row in rows]
    smallest, members = range_minimum(smallest, first, end), subtree(ending)
    inner = ~edge
    children = np.bincount(parent[1:][inner[1:]], minlength=count)
    above = [None] * count
    for node in np.flatnonzero(edge):
        above[node] = [*(above[parent[node]] if node else []), ids[node]]
    apart = edge[parent] | (parent < 0)
    columns = [
        np.full(count, block),
        pa.array(ids, pa.binary()),
        pa.array([ids[p] if p >= 0 and a else None for p, a in zip(parent, apart)], pa.binary()),
        np.array(depth, np.int64),
        smallest,
        pa.array(smallest[parent], mask=apart),
        members,
        children,
        subtree(inner & (end - first == 1)),
        subtree(np.where(inner, (members - 1) * words, 0)),
        words,
        pa.array(above, pa.list_(pa.binary())),
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in NODE.split(", ")])


def _nodes(sequences: DataFrame, block_turns: int) -> DataFrame:
    def run(batches):
        block, rows, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += len(row["words"]) + 1
                if turns >= block_turns:
                    yield block_nodes(block, rows)
                    block, rows, turns = block + 1, [], 0
        if rows:
            yield block_nodes(block, rows)

    ordered = sequences.select("turns", "words", "members", "conv_id").repartitionByRange("turns").sortWithinPartitions("turns")
    return ordered.mapInArrow(run, NODE)


def _shared_nodes(parts: DataFrame) -> DataFrame:
    """Add up the nodes that several blocks may have; few, a block's first and last way down."""
    merged = materialize(
        parts.groupBy("id").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            *[F.first(c).alias(c) for c in ("parent_id", "depth", "words", "ancestors")],
        ),
        "shared-nodes",
    )
    below = merged.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("shared_children"))
    counted = merged.join(below, "id", "left").withColumn("n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0)))
    # What such a node adds itself counts for all nodes above it as well.
    own = counted.select(
        F.explode("ancestors").alias("id"),
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    sums = own.groupBy("id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    above = merged.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return (
        counted.join(sums, "id")
        .join(above, "parent_id", "left")
        .withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved")})
    )


def _id_digests(members: DataFrame) -> DataFrame:
    """(id, ends_sha256): the digest of the ascending conv_ids of each distinct conversation.

    However many there are of one, they are sorted and written out in many tasks;
    a last one only reads the text through.
    """

    def write_out(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch]).group_by("id", use_threads=False).aggregate([("conv_id", "list"), ("conv_id", "min")])
            texts = [",".join(map(str, ids)) for ids in table["conv_id_list"].to_pylist()]
            yield pa.RecordBatch.from_arrays([table["id"].combine_chunks(), table["conv_id_min"].combine_chunks(), pa.array(texts, pa.string())], ["id", "first", "text"])

    def digest(batches):
        node, found = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["id"] == node:
                    found.update(b"," + row["text"].encode())
                    continue
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"id": [node], "ends_sha256": [found.hexdigest()]})
                node, found = row["id"], hashlib.sha256(row["text"].encode())
        if node is not None:
            yield pa.RecordBatch.from_pydict({"id": [node], "ends_sha256": [found.hexdigest()]})

    ordered = members.repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id")
    texts = ordered.mapInArrow(write_out, "id binary, first long, text string")
    return texts.repartition("id").sortWithinPartitions("id", "first").mapInArrow(digest, "id binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, block_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in turns(conv_id, place, role, text).

    Turns go by `place`; a row whose place is null only says that its
    conversation exists, if it has no turns. Null roles and texts count as empty
    ones, and turns are equal if both are. Returns conv_id (the smallest that begins so),
    depth, parent_conv_id, n_convs, n_children, n_leaves (ends of the tree below,
    or the node itself), saved_tokens (words that need not be stored or read again
    if all conversations below share their beginnings) and ends_sha256 (over the
    conv_ids that end here). A table without rows has no tree. A
    task holds the digests of `block_turns` turns, or of its longest conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.when(F.col("place").isNotNull(), F.struct("place", digest.alias("turn"), words.alias("words")))
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("all"))
    joined = F.aggregate("all.turn", F.lit(b""), lambda before, one: F.concat(before, one))
    members = materialize(conversations.select("conv_id", joined.alias("turns"), F.col("all.words").alias("words")), "conversations")
    sequences = members.groupBy("turns").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    nodes = materialize(_nodes(sequences, block_turns), "prefix-nodes")

    parts = nodes.filter("ancestors IS NOT NULL")
    shared = materialize(_shared_nodes(parts), "prefix-spines")
    # A shared node's children learn its smallest member block by block.
    parents = parts.select("block", "id").join(shared.select("id", F.col("conv_id").alias("known")), "id").withColumnRenamed("id", "parent_id")
    inner = nodes.filter("ancestors IS NULL")
    hanging = inner.filter("parent_id IS NOT NULL").join(parents, ["block", "parent_id"]).withColumn("parent_conv_id", F.col("known"))
    columns = ["id", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = inner.filter("parent_id IS NULL").select(columns).unionByName(hanging.select(columns)).unionByName(shared.select(columns))
    ends = _id_digests(members.select(F.unhex(F.md5("turns")).alias("id"), "conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return whole.join(ends, "id", "left").select(*columns[1:], F.coalesce("ends_sha256", none).alias("ends_sha256"))


def with_shared_openings(conversations: DataFrame, every: int = 20, most: int = 4) -> DataFrame:
    """Turns for `prefix_tree` in which groups of conversations begin alike.

    Each conversation takes its first turns from the one whose conv_id is the
    multiple of `every` at or before its own: none to `most` - 1 of them, by the
    crc32 of its conv_id. Its own turns follow from there on. Turns go by `turn`,
    null first, and equal ones by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    own = conversations.select("conv_id", "turn", *texts).withColumn("at", F.row_number().over(order).cast("long"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).alias("taken")
    own = materialize(own.select("conv_id", "at", "role", "text", taken), "ordered-turns")
    firsts = own.filter((F.col("conv_id") % every == 0) & (F.col("at") < most)).select(F.col("conv_id").alias("first_id"), "at", "role", "text")
    groups = own.filter("at = 1").select("conv_id", "taken", (F.col("conv_id") - F.col("conv_id") % every).alias("first_id"))
    opening = groups.join(firsts, "first_id").filter(F.col("at") <= F.col("taken")).select("conv_id", F.col("at").alias("place"), "role", "text")
    # Own turns come after all opening ones; a first row keeps conversations that lose all theirs.
    rest = own.select("conv_id", F.when(F.col("at") > F.col("taken"), F.col("at") + most).alias("place"), "role", "text")
    return opening.unionByName(rest)
