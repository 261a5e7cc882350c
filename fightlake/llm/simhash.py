"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; a bit is set when more than half of a document's
word shingles have it set in their hash. Fingerprints that differ in at most
`max_bits` bits are linked, and linked documents form one group.

Finding the links: two fingerprints within `max_bits` agree on at least
`blocks - max_bits` of their `blocks` bit blocks, so every linked pair meets
under some choice of that many blocks. Among the fingerprints that meet, a
table of Hamming distances to fixed reference fingerprints is computed once
per fingerprint. By the triangle inequality two fingerprints within
`max_bits` differ by at most that much in every column of the table; pairs
that differ more are discarded, and the rest are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.llm.arrays import join_trees, pass_small_batches, slices, whole_runs
from fightlake.operators.graph import component_labels
from fightlake.session import materialize

# Reference fingerprints: fixed pseudo-random 64-bit values.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of `words` words.

    Words are split at ASCII white space and A-Z are lower-cased. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    last = ends[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        spans = zip(starts[at : min(at + 65_536, n)].tolist(), last[at : at + 65_536].tolist())
        hashes = np.array([digest(line[i:j], 42) for i, j in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    pass_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _block_keys(max_bits: int, blocks: int):
    """One key column per choice of blocks that a linked pair can agree on."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        yield F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed)))


def _in_tiles(keyed: DataFrame, tile: int) -> DataFrame:
    """Deal the fingerprints of a common key to tiles, so that any two of them share one.

    They are cut into parts of about `tile` fingerprints, and every pair of parts
    gets a key of its own.
    """
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > tile)
    common = materialize(common.select("key", F.ceil(F.col("n") / tile).alias("parts")), "common-keys")
    if common.count() <= 1_000_000:
        common = F.broadcast(common)
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pair = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    others = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = keyed.join(common, "key", "left").withColumn("part", part).withColumn("other", F.explode(others))
    return dealt.select("doc_id", "fingerprint", F.when(F.col("parts").isNull(), F.col("key")).otherwise(pair).alias("key"))


def link_fingerprints(prints: DataFrame, max_bits: int = 3, blocks: int = 6, tile: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` of each other.

    prints(doc_id, fingerprint) holds each fingerprint once. Every group gets
    enough links to hold it together, never all of its pairs. Keys that over
    `tile` fingerprints share are compared by several tasks.
    """

    def run(batches):
        for table in whole_runs(batches, "key"):
            key = table.column("key").to_numpy()
            bits = table.column("fingerprint").to_numpy().view(np.uint64)
            ids = table.column("doc_id").to_numpy()
            shared = np.concatenate([[False], key[1:] == key[:-1]])
            shared[:-1] |= shared[1:]
            key, bits, ids = key[shared], bits[shared], ids[shared]
            distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
            root = np.arange(len(ids))
            low = np.arange(len(ids))
            step = 1
            while True:
                low = low[: np.searchsorted(low, len(ids) - step)]
                low = low[key[low] == key[low + step]]
                if not low.size:
                    break
                a, b = low, low + step
                for column in range(len(PIVOTS)):
                    near = np.abs(distances[a, column] - distances[b, column]) <= max_bits
                    a, b = a[near], b[near]
                near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
                root = join_trees(root, a[near], b[near])
                step += 1
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    keyed = prints.select("doc_id", "fingerprint", F.explode(F.array(*_block_keys(max_bits, blocks))).alias("key"))
    return _in_tiles(keyed, tile).repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    `component_id` is the smallest doc_id reachable over links between
    fingerprints that differ in at most `max_bits` bits. Null and empty texts
    have fingerprint 0 and are linked like any other; rows that repeat a
    doc_id are returned as often as they come; a document without an id joins
    the group of its fingerprint. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    labels = component_labels(link_fingerprints(firsts.filter("doc_id IS NOT NULL"), max_bits))
    groups = firsts.join(labels.withColumnRenamed("v", "doc_id"), "doc_id", "left").select(
        F.col("fingerprint"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` without all but the first document of each group.

    The document with the smallest id stays. Rows without an id can't be told
    apart and stay; rows that share an id stay or go together.
    """
    repeats = near_duplicates(docs, **settings).filter("component_id < doc_id").select(F.col("doc_id").alias("repeat_id")).distinct()
    return docs.join(repeats, docs["doc_id"] == repeats["repeat_id"], "left_anti")
