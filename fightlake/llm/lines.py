"""Reversible removal of lines that repeat across documents.

A line's key is the line without white space around it, A-Z in lower case. A
key of at least `MIN_CHARS` characters that several documents hold is kept
only in the one with the smallest id.

The index of a corpus has three stored tables: references (doc_id, digest),
one row per document and key; counts (digest, n_docs, first_doc), the exact
state of each key; and one cuckoo filter per shard of digests. When documents
are added, the filters tell which of their keys are surely new, so that only
the others are merged with the counts. When documents are removed, keys that
nobody holds any more leave the filters, and keys whose first document went
pass to the next one, as if the documents had never been added.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.llm.arrays import slices
from fightlake.llm.cuckoo import CuckooFilter
from fightlake.session import materialize

MIN_CHARS = 10
SPACE = b" \t\n\x0b\x0c\r"


def line_digest(line: bytes) -> bytes | None:
    """The digest of a line's key, None for a key that is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_references(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): the distinct keys that count of every document."""

    def run(batches):
        for batch in slices(batches):
            ids, digests = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                found = {line_digest(line) for line in (text or b"").split(b"\n")} - {None}
                ids += [doc] * len(found)
                digests += sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, digest binary")


@dataclass
class LineIndex:
    """The state of a corpus; `shards` bounds the keys that one task handles."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def empty_index(spark: SparkSession, shards: int) -> LineIndex:
    """An index without documents; plan about 100,000 keys for each shard."""
    return LineIndex(
        spark.createDataFrame([], "doc_id long, digest binary"),
        spark.createDataFrame([], "digest binary, n_docs long, first_doc long"),
        spark.createDataFrame([], "shard int, filter binary"),
        shards,
    )


def _hashes(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("digest").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))


def _with_filters(index: LineIndex, keys: DataFrame, update) -> DataFrame:
    """Run `update(filter, hashes) -> known` on each shard's filter and keys.

    Returns the keys with `known`, and a row with the new `filter` per shard.
    """

    def run(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        shard = rows["shard"].iloc[0] if len(rows) else filters["shard"].iloc[0]
        held = CuckooFilter(bytes(filters["filter"].iloc[0]) if len(filters) else None)
        known = update(held, _hashes(rows["digest"]))
        state = pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})
        return pd.concat([rows.assign(known=known, filter=None), state]).reindex(columns=["shard", "digest", "n_docs", "first_doc", "known", "filter"])

    shard = F.pmod(F.xxhash64("digest"), F.lit(index.shards)).cast("int")
    sharded = keys.select(shard.alias("shard"), "digest", "n_docs", "first_doc")
    return sharded.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(
        run, "shard int, digest binary, n_docs long, first_doc long, known boolean, filter binary"
    )


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with `docs`, whose ids must be new to it and unique."""

    def update(held: CuckooFilter, hashes: np.ndarray) -> np.ndarray:
        known = held.contains(hashes)
        held.add(hashes[~known])
        return known

    def mark(held: CuckooFilter, hashes: np.ndarray) -> np.ndarray:
        held.add(hashes)
        return np.ones(len(hashes), bool)

    references = materialize(line_references(docs), "line-references")
    probed = materialize(_with_filters(index, _counted(references), update), "line-filters")
    keys = probed.filter("digest IS NOT NULL")
    maybe = keys.filter("known").select("digest", "n_docs", "first_doc")
    merged = (
        index.counts.join(maybe.select("digest"), "digest", "left_semi")
        .unionByName(maybe)
        .groupBy("digest")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
    )
    untouched = index.counts.join(maybe.select("digest"), "digest", "left_anti")
    counts = keys.filter("NOT known").select("digest", "n_docs", "first_doc").unionByName(untouched).unionByName(merged)
    added = LineIndex(
        index.references.unionByName(references),
        materialize(counts, "line-counts"),
        probed.filter("filter IS NOT NULL").select("shard", "filter"),
        index.shards,
    )
    # A new key that the filter took for a known one still needs its own mark,
    # or it would be lost when the other key goes.
    mistaken = maybe.join(index.counts.select("digest"), "digest", "left_anti")
    marked = materialize(_with_filters(added, mistaken, mark), "line-filters")
    added.filters = marked.filter("filter IS NOT NULL").select("shard", "filter")
    return added


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index as if the documents with the ids of `docs` had not been added."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    gone = index.references.join(ids, "doc_id", "left_semi").select("digest").distinct()
    references = materialize(index.references.join(ids, "doc_id", "left_anti"), "line-references")
    left = materialize(_counted(references.join(gone, "digest", "left_semi")), "line-counts")
    lost = gone.join(left, "digest", "left_anti").withColumns({"n_docs": F.lit(0).cast("long"), "first_doc": F.lit(None).cast("long")})

    def update(held: CuckooFilter, hashes: np.ndarray) -> np.ndarray:
        held.remove(hashes)
        return np.zeros(len(hashes), bool)

    filters = materialize(_with_filters(index, lost, update), "line-filters")
    counts = index.counts.join(gone, "digest", "left_anti").unionByName(left)
    return LineIndex(
        references,
        materialize(counts, "line-counts"),
        filters.filter("filter IS NOT NULL").select("shard", "filter"),
        index.shards,
    )


def repeated_lines(index: LineIndex) -> DataFrame:
    """(doc_id, digest) of every key that a document must give up."""
    several = index.counts.filter("n_docs > 1").select("digest", "first_doc")
    return index.references.join(several, "digest").filter("NOT doc_id <=> first_doc").select("doc_id", "digest")


def drop_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): texts without their repeated lines.

    A null or empty text is one empty line. The other lines stay as they are,
    joined by line breaks. `n_lines` counts the lines before.
    """

    def run(batches):
        for batch in slices(batches):
            texts, lines, dropped = [], [], []
            digests = batch.column("digests").to_pylist()
            for text, gone in zip(batch.column("text").cast(pa.binary()).to_pylist(), digests):
                every = (text or b"").split(b"\n")
                gone = set(gone or ())
                kept = [line for line in every if line_digest(line) not in gone] if gone else every
                texts.append(b"\n".join(kept))
                lines.append(len(every))
                dropped.append(len(every) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines), pa.array(dropped)],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    gone = repeats.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(gone, "doc_id", "left")
    return rows.select("doc_id", "text", "digests").mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long")
