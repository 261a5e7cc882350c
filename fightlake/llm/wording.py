"""Word perplexity: how expected a text's words are, and their order.

An interpolated modified Kneser-Ney model over word pairs. Its counts hold
every word and pair of the trusted text, so they grow with it, and stay in
Spark. Texts are kept in blocks, as numbers into the block's list of words. A
block sends the hash of each of its distinct pairs once, packed with the others
that go to the same shard of all pairs, and gets their counts back in the same
order. Then it does the same with its words. That moves far less than a row for
each document and pair would, and a task holds one block or one shard at a time.

The trusted texts are dealt into two halves with a model each, and every text
is scored by the model of the other half. Otherwise trusted texts would find
all their own pairs, and no other text could come near them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from fightlake.llm.arrays import slices
from fightlake.llm.packed import pack_columns, pack_numbers, unpack_columns, unpack_numbers
from fightlake.session import materialize, scratch_path

# Text hashed at once; the arrays for it take some 40 times as much memory.
SLICE_BYTES = 1 << 20
# Scripts written without spaces: each character counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_BLANKS = bytes(32 if b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 128 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C17
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_LETTERS[32] = 0
# The hash of the mark that opens every text.
_MARK = _LETTERS[0]
# Pairs and words are told apart by this many bits of their hash.
_KEY_BITS = 56
# Pairs are sent in so many turns, as what one has sent is removed from disk before the next.
_TURNS = 2


def text_id(text: Column) -> Column:
    """Names a text; equal texts have equal scores."""
    return F.xxhash64(text)


def discounts(one: int, two: int, three: int, four: int) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, by how many n-grams come one to four times.

    Never nothing, so that every context leaves a share for what was not seen in it.
    """
    y = one / (one + 2 * two) if one else 0.5
    steps = enumerate(((one, two), (two, three), (three, four)), 1)
    return [min(max(n - (n + 1) * y * above / here, 0.1), n) if here else 0.5 for n, (here, above) in steps]


def _words(texts: pa.Array) -> np.ndarray:
    """Hashes of all words of the texts; a mark opens every text."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
    raw = [t.translate(_BLANKS) for t in lower.cast(pa.binary()).to_pylist()]
    if any(max(t, default=0) >= 0xE0 for t in raw):
        raw = pc.replace_substring_regex(pa.array(raw, pa.binary()).cast(pa.string()), _UNSPACED, r" \1 ").cast(pa.binary()).to_pylist()
    # A zero byte in a text is no mark.
    data = np.frombuffer(b"".join(b" \0 " + t.replace(b"\0", b" ") for t in raw), np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    power = np.cumprod(np.full(len(data), _BASE, np.uint64))
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    return np.add.reduceat(_LETTERS[data] * power, starts) * back[starts]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct key is, by ascending key, and the number of every key among them."""
    order = np.argsort(keys).astype(np.int32)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    del ordered
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], place


def _store_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """(block, ids, words, codes): texts as numbers of words, frequent words first.

    Stored in buckets, so that what comes back for a block is joined with it in place.
    """

    def run(batches):
        block, ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def whole_block():
            hashes = np.concatenate(held)
            held.clear()
            first, codes = _distinct(hashes)
            words = hashes[first]
            del hashes
            order = np.argsort(-np.bincount(codes), kind="stable")
            number = np.empty(len(order), "<u4")
            number[order] = np.arange(len(order))
            columns = [pa.array([block]), pa.array([np.concatenate(ids)]), pa.array([words[order].tobytes()]), pa.array([pack_numbers(number[codes])], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "words", "codes"])

        for batch in slices(batches, SLICE_BYTES):
            if batch.num_rows:
                ids.append(batch.column("id").to_numpy())
                held.append(_words(batch.column("text")))
                size += batch.nbytes
            if size > block_bytes:
                yield whole_block()
                block, ids, held, size = block + 1, [], [], 0
        if held:
            yield whole_block()

    spark = docs.sparkSession
    blocks = docs.select(text_id(F.col("text")).alias("id"), "text").mapInArrow(run, "block long, ids array<long>, words binary, codes binary")
    path = scratch_path(spark, "word-blocks")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", path).saveAsTable(name)
    return spark.table(name)


class _Block:
    """The distinct pairs of a block's texts by ascending key, and where each comes."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        codes = unpack_numbers(row["codes"]).view(np.int32)
        self.starts = np.flatnonzero(self.words[codes] == _MARK)
        self.sizes = np.diff(np.append(self.starts, len(codes)))
        # The mark follows the last word.
        before = np.roll(codes, 1)
        before[self.starts] = codes[self.starts + self.sizes - 1]
        keys = self.words[before]
        keys *= _PAIR
        keys += self.words[codes]
        keys >>= np.uint64(64 - _KEY_BITS)
        first, self.place = _distinct(keys)
        self.keys, self.before, self.word = keys[first], before[first], codes[first]

    def by_word(self) -> np.ndarray:
        """The order of the words by ascending key."""
        return np.argsort(self.words, kind="stable")


def _messages(block: int, keys: np.ndarray, values: list[np.ndarray], shards: int) -> pa.RecordBatch:
    """(shard, block, sent): ascending keys with their values, cut where the next shard's keys begin."""
    shard = (keys >> np.uint64(_KEY_BITS - 24)) * np.uint64(shards) >> np.uint64(24)
    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(keys)).tolist()
    sent = [pack_columns(np.diff(keys[a:b], prepend=np.uint64(0)), *[v[a:b] for v in values]) for a, b in zip(cuts, cuts[1:])]
    columns = [pa.array(shard[cuts[:-1]].astype(np.int32)), pa.array([block] * len(sent), pa.int64()), pa.array(sent, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "block", "sent"])


def _received(sent: pa.Table, values: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """A shard's messages: where each ends, see `_distinct`, and the sums of each distinct key's values."""
    parts = [unpack_columns(value, 1 + values) for value in sent.column("sent").to_pylist()]
    first, place = _distinct(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts]))
    sums = [np.bincount(place, np.concatenate([p[n] for p in parts]), len(first)).astype(np.int64) for n in range(1, 1 + values)]
    return np.cumsum([p.shape[1] for p in parts]), first, place, sums


def _answered(answers: list[dict], columns: int) -> np.ndarray:
    """The values of all keys of a block, by ascending key."""
    return np.concatenate([unpack_columns(a["counts"], columns) for a in sorted(answers, key=lambda a: a["shard"])], axis=1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each holds a whole block."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _send_pairs(blocks: DataFrame, shards: int, turn: int) -> DataFrame:
    """A block's pairs for this turn's shards, and how often each comes in both halves of its trusted texts."""
    # The smallest keys of this turn's first shard and the next turn's.
    bounds = [-(-(shards * t // _TURNS << 24) // shards) << (_KEY_BITS - 24) for t in (turn, turn + 1)]

    def run(batches):
        for row in _rows(batches):
            block = _Block(row)
            trusted = np.isin(block.ids, np.array(row["trusted"] or [], np.int64))
            times = []
            for half in (0, 1):
                counted = np.repeat(trusted & (block.ids & 1 == half), block.sizes)
                times.append(np.bincount(block.place[counted], minlength=len(block.keys)))
            start, end = np.searchsorted(block.keys, np.array(bounds, np.uint64)).tolist()
            if start < end:
                yield _messages(row["block"], block.keys[start:end], [n[start:end] for n in times], shards)

    return blocks.mapInArrow(run, "shard int, block long, sent binary")


def _count_pairs(sent: pa.Table) -> pa.Table:
    """Add up the pairs of one shard. One of the blocks that have a trusted pair is told to count it for its words."""
    ends, first, place, totals = _received(sent, 2)
    chosen = np.zeros(len(place), np.int64)
    chosen[first] = totals[0] + totals[1] > 0
    packed = [pack_columns(*[n[place[a:b]] for n in totals], chosen[a:b]) for a, b in zip([0, *ends], ends)]
    return pa.table({"block": sent.column("block"), "shard": sent.column("shard"), "counts": pa.array(packed, pa.binary())})


def _send_words(blocks: DataFrame, shards: int) -> DataFrame:
    """A block's words, and for both halves how many words each follows, how often it is followed, and by how many words once, twice, three, four and more than two times."""

    def run(batches):
        for row in _rows(batches):
            block = _Block(row)
            *totals, chosen = _answered(row["pairs"], 3)
            order, found = block.by_word(), []
            for n in totals:
                own = (chosen > 0) & (n > 0)
                n, before = n[own], block.before[own]
                counts = [np.bincount(block.word[own], minlength=len(order)), np.bincount(before, n, len(order))]
                counts += [np.bincount(before[kind], minlength=len(order)) for kind in (n == 1, n == 2, n == 3, n == 4, n > 2)]
                found += [c[order] for c in counts]
            yield _messages(row["block"], block.words[order] >> np.uint64(64 - _KEY_BITS), found, shards)

    return blocks.mapInArrow(run, "shard int, block long, sent binary")


def _count_words(sent: pa.Table) -> pa.Table:
    """Add up the words of one shard: answers to the blocks, and in the first row the shard's part of what `_models` needs."""
    ends, _, place, sums = _received(sent, 14)
    kept, totals = [], []
    for half in (0, 7):
        follows, uses, one, two, three, four, more = sums[half : half + 7]
        kept += [follows, uses, one, two, more]
        totals += [np.count_nonzero(kind) for kind in (follows == 1, follows == 2, follows == 3, follows == 4, follows > 2, follows > 0)]
        totals += [int(n.sum()) for n in (follows, one, two, three, four)]
    packed = [pack_columns(*[n[place[a:b]] for n in kept]) for a, b in zip([0, *ends], ends)]
    totals = pa.array([totals] + [None] * (len(packed) - 1), pa.list_(pa.int64()))
    return pa.table({"block": sent.column("block"), "shard": sent.column("shard"), "counts": pa.array(packed, pa.binary()), "totals": totals})


def _models(counted: DataFrame) -> dict[int, tuple[list[float], list[float], int, float]]:
    """Of each half with trusted text: word and pair discounts, the number of distinct pairs, and an unknown word's share."""
    sums = counted.agg(*[F.sum(F.col("totals")[n]) for n in range(22)]).first()
    models = {}
    for half in (0, 1):
        follow_1, follow_2, follow_3, follow_4, follow_more, words, follows, *pairs = sums[11 * half : 11 * half + 11]
        if words:
            single = discounts(follow_1, follow_2, follow_3, follow_4)
            # What the discounts leave is shared by all words, the unknown ones as one more.
            least = np.dot(single, [follow_1, follow_2, follow_more]) / follows / (words + 1)
            models[half] = single, discounts(*pairs), follows, float(least)
    return models


def _score_blocks(blocks: DataFrame, models: dict[int, tuple[list[float], list[float], int, float]]) -> DataFrame:
    """(id, word_perplexity) of every text, from the counts of its block's pairs and words."""

    def run(batches):
        for row in _rows(batches):
            block = _Block(row)
            pairs = _answered(row["pairs"], 3)
            words = np.empty((10, len(block.words)))
            words[:, block.by_word()] = _answered(row["known"], 10)
            perplexity = np.full(len(block.ids), np.nan)
            for model, (single, pair, distinct, least) in models.items():
                follows, uses, one, two, more = words[5 * model : 5 * model + 5]
                cuts = np.array([0.0, *single])[np.minimum(follows, 3).astype(int)]
                # Known words' values have single precision.
                share = np.where(follows > 0, ((follows - cuts) / distinct + least).astype(np.float32).astype(float), least)
                saved = (one * pair[0] + two * pair[1] + more * pair[2]) / np.maximum(uses, 1)
                rest = np.where(uses > 0, saved.astype(np.float32).astype(float), 1.0)
                n = pairs[model].astype(float)
                left = n - np.array([0.0, *pair])[np.minimum(n, 3).astype(int)]
                value = np.log(left / np.maximum(uses, 1)[block.before] + rest[block.before] * share[block.word])
                mean = np.add.reduceat(value[block.place], block.starts) / block.sizes
                judged = block.ids & 1 != model
                perplexity[judged] = np.exp(-mean[judged])
            yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(perplexity, from_pandas=True)], ["id", "word_perplexity"])

    return blocks.mapInArrow(run, "id long, word_perplexity double")


def word_perplexity(docs: DataFrame, trusted: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """(id, word_perplexity) of every distinct text of docs(text), by those among them that trusted(id) names.

    Null if the other half has no trusted text. `id` is the text_id.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _store_blocks(docs, block_bytes)
    named = blocks.select("block", F.explode("ids").alias("id")).join(trusted.select("id"), "id", "left_semi")
    named = named.groupBy("block").agg(F.collect_set("id").alias("trusted"))

    def answers(counted: DataFrame, name: str) -> DataFrame:
        # Each holds the counts of one block, so no list outgrows its block.
        return counted.groupBy("block").agg(F.collect_list(F.struct("shard", "counts")).alias(name))

    schema = "block long, shard int, counts binary"
    marked = blocks.join(named, "block", "left")
    turns = [_send_pairs(marked, shards, turn).groupBy("shard").applyInArrow(_count_pairs, schema) for turn in range(_TURNS)]
    pairs = reduce(DataFrame.unionByName, [materialize(turn, "pair-counts") for turn in turns])
    paired = blocks.join(answers(pairs, "pairs"), "block")
    sent = _send_words(paired, shards)
    words = materialize(sent.groupBy("shard").applyInArrow(_count_words, f"{schema}, totals array<long>"), "word-counts")
    scores = _score_blocks(paired.join(answers(words, "known"), "block"), _models(words))
    return materialize(scores.groupBy("id").agg(F.max("word_perplexity").alias("word_perplexity")), "word-perplexity")
