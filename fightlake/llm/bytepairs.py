"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are split into words where they are read. A block of documents keeps its
words' numbers in the order of the text and sends each distinct word once to a
shard of all words. There every distinct word of the corpus is encoded once,
and its ids go back to the blocks that asked, which put them in the places of
the words. Decoding joins the ids with the table of each token's bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from fightlake.llm.arrays import pass_small_batches, slices
from fightlake.llm.packed import by_frequency, by_shard, gather, pack_numbers, pack_places, pack_words, unpack_numbers, unpack_places, unpack_words
from fightlake.session import materialize

# The split pattern of the public 50k byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK = "block long, shard int, doc_ids array<long>, sizes array<long>, content binary, places binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a rank file of base64 text and a number a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def split_pattern(pattern: str) -> regex.Pattern:
    """A tokenizer's split pattern, in which white space is what Unicode calls so."""
    return regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def _words(split: regex.Pattern, text: str, at_once: int = 1_000_000) -> Iterator[list[str]]:
    """The words of a text, in lists of a bounded length."""
    if len(text) <= at_once:
        yield split.findall(text)
        return
    found = (m.group() for m in split.finditer(text))
    while words := list(islice(found, at_once)):
        yield words


def _split(docs: DataFrame, pattern: str, shards: int, block_bytes: int) -> DataFrame:
    """Rows of `BLOCK`: documents as numbers of words, and the words for each shard with their numbers."""

    def run(batches):
        split = split_pattern(pattern)
        block, numbers, size, held = TaskContext.get().partitionId() << 32, {}, 0, []

        def rows(shard, doc_ids, sizes, content, places):
            columns = [[block] * len(content), shard, doc_ids, sizes, content, places]
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "shard", "doc_ids", "sizes", "content", "places"]
            )

        def whole_block():
            words, _, texts = by_frequency(list(numbers), [codes for *_, codes in held])
            for (doc_ids, sizes, _), codes in zip(held, texts):
                yield rows([None], [doc_ids], [sizes], [pack_numbers(codes)], [None])
            for shard, places in by_shard(words, shards).items():
                yield rows([shard], [None], [None], [pack_words([words[i] for i in places])], [pack_places(places)])

        for batch in slices(batches, 4 << 20):
            codes, sizes = array("I"), []
            for text in batch.column("text"):
                before = len(codes)
                for found in _words(split, text.as_py() or ""):
                    codes.extend([numbers.setdefault(w, len(numbers)) for w in found])
                sizes.append(len(codes) - before)
            held.append((batch.column("doc_id").to_pylist(), sizes, np.frombuffer(codes, "<u4")))
            size += batch.nbytes
            if size > block_bytes:
                yield from whole_block()
                block, numbers, size, held = block + 1, {}, 0, []
        yield from whole_block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK)


def _encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each distinct word of a shard once, for all blocks that have it."""

    def run(batches):
        # Every word is one match of this pattern, whatever characters it has.
        tokenizer = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        shard, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, known = row["shard"], {}
                asked = unpack_words(row["content"])
                for word in asked:
                    if word not in known:
                        known[word] = array("I", tokenizer.encode_ordinary(word))
                ids = [known[word] for word in asked]
                flat = np.frombuffer(b"".join(ids), "<u4")
                sizes = np.fromiter(map(len, ids), "<u4", len(ids))
                answer = pa.array([pack_numbers(np.concatenate([np.array([len(ids)], "<u4"), sizes, flat]))], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), answer, pa.array([row["places"]], pa.binary())], ["block", "content", "places"])

    asked = words.select("block", "shard", "content", "places").repartition("shard").sortWithinPartitions("shard")
    return asked.mapInArrow(run, "block long, content binary, places binary")


class _BlockIds:
    """The token ids of each word of one block, by the word's number."""

    def __init__(self, answers: list[tuple[bytes, bytes]]):
        places, sizes, flat = [], [], []
        for content, numbers in answers:
            answer = unpack_numbers(content)
            count = int(answer[0])
            places.append(unpack_places(numbers))
            sizes.append(answer[1 : count + 1].astype(np.int64))
            flat.append(answer[count + 1 :])
        order = np.concatenate(places)
        dealt = np.concatenate(sizes)
        self.ids = np.concatenate(flat)
        self.sizes, self.starts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        self.sizes[order] = dealt
        self.starts[order] = np.cumsum(dealt) - dealt


def _reassemble(rows: DataFrame) -> DataFrame:
    def run(batches):
        block, answers, words = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, answers, words = row["block"], [], None
                if row["doc_ids"] is None:
                    answers.append((row["content"], row["places"]))
                    continue
                # A block's words come before its documents.
                codes, ends = unpack_numbers(row["content"]), np.cumsum([0, *row["sizes"]])
                ids, word_ends = np.zeros(0, "<u4"), np.zeros(0, np.int64)
                if len(codes):
                    words = words or _BlockIds(answers)
                    ids, word_ends = gather(words.ids, words.starts, words.sizes, codes)
                offsets = (4 * np.concatenate([[0], word_ends])[ends]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), data], ["doc_id", "token_ids"])

    return rows.repartition("block").sortWithinPartitions("block", F.col("doc_ids").isNotNull()).mapInArrow(run, "doc_id long, token_ids binary")


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, shards: int | None = None, block_bytes: int = 64 << 20) -> DataFrame:
    """(doc_id, token_ids) of every document: its ids as little-endian unsigned 32-bit numbers.

    Every match of `pattern` is encoded on its own and no text counts as a
    special token. Null and empty texts have no ids; repeated ids, null ones and
    other columns do no harm. `shards` of the distinct words are one task's work
    each, and blocks of about `block_bytes` of text share a list of words.
    """
    pass_small_batches(docs.sparkSession)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(_split(docs, pattern, shards, block_bytes), "word-blocks")
    encoded = _encode_words(blocks.filter("shard IS NOT NULL"), ranks)
    texts = blocks.filter("shard IS NULL").select("block", "doc_ids", "sizes", "content", "places")
    return _reassemble(texts.unionByName(encoded, allowMissingColumns=True))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that the ids in `token_ids` stand for.

    The token table has one row for each entry of the vocabulary and goes to all
    tasks. Null ids decode to null; an id that the vocabulary lacks is an error.
    """
    pass_small_batches(encoded.sparkSession)
    columns = encoded.columns

    def run(batches):
        table = pa.array([token for token, _ in sorted(ranks.items(), key=lambda entry: entry[1])], pa.binary())
        number = np.full(max(ranks.values(), default=0) + 1, -1, np.int64)
        number[sorted(ranks.values())] = np.arange(len(ranks))
        for batch in slices(batches, 4 << 20):
            packed = batch.column("token_ids")
            ids = np.frombuffer(b"".join(x for x in packed.to_pylist() if x), "<u4")
            tokens = table.take(pa.array(number[ids]))
            bounds = np.frombuffer(tokens.buffers()[1], np.int32, len(ids) + 1, 4 * tokens.offset) if len(ids) else np.zeros(1, np.int32)
            sizes = pc.binary_length(packed).fill_null(0).to_numpy() // 4
            offsets = np.ascontiguousarray(bounds[np.concatenate([[0], np.cumsum(sizes)])])
            decoded = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(offsets), tokens.buffers()[2] or pa.py_buffer(b"")])
            if packed.null_count:
                decoded = pc.if_else(packed.is_valid(), decoded, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), decoded], [*columns, "decoded"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(run, schema)
