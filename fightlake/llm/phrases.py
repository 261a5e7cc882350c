"""Phrases whose words come together more often than apart.

Texts become blocks of word numbers of one language each. A word that comes too
seldom in the whole corpus can be in no frequent phrase and ends a piece of
text like a punctuation mark does. Over each block's other words an index by
the Burrows-Wheeler transform lists every phrase up to a length with its count.
Phrases that can be frequent are found by the sums of hash buckets; only their
counts are added up over all blocks, and phrases are scored from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from fightlake.llm.arrays import pass_small_batches, slices
from fightlake.llm.packed import by_frequency, by_shard, pack_numbers, pack_places, pack_words, unpack_numbers, unpack_places, unpack_words
from fightlake.session import materialize

BREAKS = "[.,;:!?\\x0A-\\x0D]"
LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Hash buckets whose phrases one task adds up at once.
BUCKETS = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

BLOCK = "block long, lang string, shard int, words long, content binary, places binary, times binary"
ANSWER = "block long, content binary, places binary, lang string, id int, word string, n long"


class PhraseIndex:
    """The places of a text of word ids, ordered by the words that follow; 0 stands between pieces.

    A step to the left turns the order by d words into the one by d + 1: places
    move to the word before, sorted by it and otherwise as they were. This is
    what the transform's last-to-first mapping does, for all phrases at once. A
    phrase then is an interval of places, and the intervals of what it grows to
    on the right lie inside.
    """

    def __init__(self, ids: np.ndarray, longest: int = LONGEST):
        text = np.concatenate([ids, np.zeros(longest, ids.dtype)])
        places = np.arange(len(text), dtype=np.int32 if len(text) < 2**31 else np.int64)
        for _ in range(longest):
            before = places - 1
            before[before < 0] += len(text)
            places = before[np.argsort(text[before], kind="stable")]
        places = places[np.searchsorted(text[places], 1) :]
        self.following = [text[(places + i) % len(text)] for i in range(longest)]

    def phrases(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The words of each phrase of this length, as columns, and how often it comes."""
        words = self.following[:length]
        if not len(words[0]):
            return words, np.zeros(0, np.int64)
        starts = np.ones(len(words[0]), bool)
        starts[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
        first = np.flatnonzero(starts)
        counts = np.diff(first, append=len(starts))
        whole = np.logical_and.reduce([w[first] > 0 for w in words])
        return [w[first[whole]] for w in words], counts[whole]


def _split(docs: DataFrame, shards: int, block_bytes: int) -> DataFrame:
    """Rows of `BLOCK`: a language's texts as word numbers, and the words for each shard with their counts."""
    names = [c.split()[0] for c in BLOCK.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def run(batches):
        block, held, size = TaskContext.get().partitionId() << 32, {}, 0

        def row(*values):
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((block, *values), kinds)], names)

        def whole_blocks():
            nonlocal block
            for lang, (numbers, texts) in held.items():
                words, times, (codes,) = by_frequency(list(numbers), [np.concatenate(texts)])
                times[words.index("\n")] = 0
                yield row(lang, None, int(times.sum()), pack_numbers(codes), None, None)
                for shard, places in by_shard(words, shards).items():
                    yield row(lang, shard, None, pack_words([words[i] for i in places]), pack_places(places), pack_numbers(times[places]))
                block += 1

        for batch in slices(batches, 4 << 20):
            # A line break is a word of its own and stands for every end of a piece.
            texts = pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), BREAKS, " \n ")
            texts = pc.binary_join_element_wise(pc.replace_substring(texts, "\t", " "), "\n", " ")
            langs = batch.column("lang")
            for lang in langs.unique():
                found = pc.split_pattern(texts.filter(pc.equal(langs, lang)), " ").flatten()
                coded = found.filter(pc.not_equal(found, "")).dictionary_encode()
                numbers, kept = held.setdefault(lang.as_py(), ({}, []))
                number = np.array([numbers.setdefault(w, len(numbers)) for w in coded.dictionary.to_pylist()], "<u4")
                kept.append(number[coded.indices.to_numpy()])
            size += batch.nbytes
            if size > block_bytes:
                yield from whole_blocks()
                held, size = {}, 0
        yield from whole_blocks()

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    return texts.mapInArrow(run, BLOCK)


def _number_words(words: DataFrame, shards: int, least: int) -> DataFrame:
    """Rows of `ANSWER`: for each block the ids of its words, 0 for rare ones; and each frequent word once."""
    names = [c.split()[0] for c in ANSWER.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.string(), pa.int64()]

    def run(batches):
        def rows(**columns):
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * size), k) for c, k in zip(names, kinds)], names)

        def answer(shard, lang, asked):
            total = {}
            for row in asked:
                for word, times in zip(unpack_words(row["content"]), unpack_numbers(row["times"]).tolist()):
                    total[word] = total.get(word, 0) + times
            frequent = [word for word, n in total.items() if n >= least]
            # Ids of different shards and languages never meet.
            ids = {word: (used + i) * shards + shard + 1 for i, word in enumerate(frequent)}
            yield rows(lang=[lang] * len(ids), id=list(ids.values()), word=frequent, n=[total[w] for w in frequent])
            for row in asked:
                found = np.array([ids.get(word, 0) for word in unpack_words(row["content"])], "<u4")
                yield rows(block=[row["block"]], content=[pack_numbers(found)], places=[row["places"]])
            return len(ids)

        group, asked, used = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if (row["shard"], row["lang"]) != group:
                    if asked:
                        used += yield from answer(*group, asked)
                    if group and row["shard"] != group[0]:
                        used = 0
                    group, asked = (row["shard"], row["lang"]), []
                asked.append(row)
        if asked:
            yield from answer(*group, asked)

    return words.repartition("shard").sortWithinPartitions("shard", "lang").mapInArrow(run, ANSWER)


def _store_texts(rows: DataFrame) -> DataFrame:
    """(block, ids, codes): the ids of a block's words, and its text as numbers of these words."""

    def run(batches):
        block, answers = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, answers = row["block"], []
                if row["places"] is not None:
                    answers.append((unpack_places(row["places"]), unpack_numbers(row["content"])))
                    continue
                # The ids of a block's words come before its text.
                ids = np.zeros(sum(len(places) for places, _ in answers), "<u4")
                for places, found in answers:
                    ids[places] = found
                columns = [pa.array([block]), pa.array([pack_numbers(ids)], pa.binary()), pa.array([row["content"]], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "codes"])

    placed = rows.repartition("block").sortWithinPartitions("block", F.col("places").isNull())
    return materialize(placed.mapInArrow(run, "block long, ids binary, codes binary"), "phrase-texts")


def _phrases(row: dict) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The words and counts of a block's phrases of two words or more, by length."""
    index = PhraseIndex(unpack_numbers(row["ids"]).view(np.int32)[unpack_numbers(row["codes"])])
    return map(index.phrases, range(2, LONGEST + 1))


def _buckets(words: list[np.ndarray], parts: int) -> np.ndarray:
    """The bucket of each phrase, one of `parts * BUCKETS`."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word.astype(np.uint64)) * _FACTOR
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(parts * BUCKETS)).astype(np.int64)


def _by_part(buckets: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that has some of these buckets, and where they are, in ascending order."""
    order = np.argsort(buckets)
    ends = np.searchsorted(buckets[order], np.arange(parts + 1) * BUCKETS)
    for part in np.flatnonzero(np.diff(ends)).tolist():
        yield part, order[ends[part] : ends[part + 1]]


def _send_buckets(texts: DataFrame, parts: int) -> DataFrame:
    """(part, block, places, times): how often a block's phrases come, by their buckets' places in each part."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for words, counts in _phrases(row):
                    buckets = _buckets(words, parts)
                    for part, own in _by_part(buckets, parts):
                        sent = [part], [row["block"]], [pack_places(buckets[own] - part * BUCKETS)], [pack_numbers(counts[own])]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in sent], ["part", "block", "places", "times"])

    return texts.mapInArrow(run, "part long, block long, places binary, times binary")


def _frequent_buckets(sent: DataFrame, least: int) -> DataFrame:
    """(block, part, places): those of a block's buckets whose phrases come `least` times or more in all blocks."""

    def add_up(part: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS, np.int64)
        for places, times in zip(part.column("places"), part.column("times")):
            np.add.at(total, unpack_places(places.as_py()), unpack_numbers(times.as_py()).astype(np.int64))
        frequent = total >= least
        found = []
        for places in part.column("places"):
            own = unpack_places(places.as_py())
            found.append(pack_places(own[frequent[own]]))
        return pa.table({"block": part.column("block"), "part": part.column("part"), "places": pa.array(found, pa.binary())})

    return sent.groupBy("part").applyInArrow(add_up, "block long, part long, places binary")


def _count_phrases(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """(w1, ..., n) of every phrase of two words or more that comes `least` times or more in all blocks.

    Most phrases are rare, and a count of each in each block would be many times
    the text. So phrases are first counted by buckets, of which there are about
    as many as words. A phrase comes no more often than its bucket, so none is
    lost, and few others are left to count.
    """

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                frequent = np.unique(np.concatenate([unpack_places(a["places"]) + a["part"] * BUCKETS for a in row["frequent"]]))
                for words, counts in _phrases(row):
                    buckets = _buckets(words, parts)
                    kept = np.isin(buckets, frequent)
                    columns = np.zeros((LONGEST + 1, np.count_nonzero(kept)), "<u4")
                    columns[: len(words)] = [w[kept] for w in words]
                    columns[-1] = counts[kept]
                    for part, own in _by_part(buckets[kept], parts):
                        packed = pa.array([pack_numbers(columns[:, own].ravel())], pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array([part]), packed], ["part", "counts"])

    schema = pa.schema([*[(w, pa.int32()) for w in WORDS], ("n", pa.int64())])

    def add_up(part: pa.Table) -> pa.Table:
        blocks = [unpack_numbers(counts.as_py()).reshape(LONGEST + 1, -1) for counts in part.column("counts")]
        counts = pa.table(list(np.concatenate(blocks, axis=1)), schema.names)
        total = counts.group_by(WORDS, use_threads=False).aggregate([("n", "sum")])
        return total.filter(pc.field("n_sum") >= least).select([*WORDS, "n_sum"]).rename_columns(schema.names).cast(schema)

    found = _frequent_buckets(_send_buckets(texts, parts), least)
    # Each list holds one block's buckets, so none outgrows its block.
    found = found.groupBy("block").agg(F.collect_list(F.struct("part", "places")).alias("frequent"))
    sent = texts.join(found, "block").mapInArrow(send, "part long, counts binary")
    return sent.groupBy("part").applyInArrow(add_up, ", ".join(f"{w} int" for w in WORDS) + ", n long")


def _part(first: int, length: int) -> F.Column:
    """Words `first` to `first + length - 1` of a phrase, as a phrase."""
    return F.struct(*[(F.col(WORDS[first + i]) if i < length else F.lit(0)).alias(w) for i, w in enumerate(WORDS)])


def _score(counts: DataFrame) -> DataFrame:
    """The candidates that stand for themselves, with their weakest cut; from (phrase, n) of all frequent phrases."""
    candidates = counts.filter("phrase.w2 > 0").select("phrase", F.col("n").alias("a"), "phrase.*")
    length = sum((F.col(w) > 0).cast("int") for w in WORDS)
    cuts, inside = [], []
    for size in range(2, LONGEST + 1):
        whole = length == size
        cuts += [F.when(whole, F.struct(F.lit(k).alias("k"), _part(0, k).alias("left"), _part(k, size - k).alias("right"))) for k in range(1, size)]
        inside += [F.when(whole, _part(i, k)) for k in range(2, size) for i in range(size - k + 1)]
    parts = candidates.select("phrase", "a", F.inline(F.array_compact(F.array(*cuts))))
    left = counts.select(F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select(F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast((cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = parts.join(left, "left").join(right, "right").withColumn("score", score)
    weakest = scored.groupBy("phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
    longer = candidates.select("a", F.explode(F.array_compact(F.array(*inside))).alias("phrase")).groupBy("phrase").agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * 80
    kept = weakest.join(longer, "phrase", "left").filter(~F.coalesce(covered, F.lit(False)))
    return kept.select("phrase", "a", "cut.*")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, shards: int | None = None, block_bytes: int = 64 << 20) -> DataFrame:
    """The `best` phrases of two to four words of each language, by how far their words belong together.

    A-Z count as a-z; marks and line breaks end a phrase. Phrases that come
    `least` times or more are cut in two at the place where the parts come most
    often without each other; the score is the phrase's share of its parts
    there, in half millionths. A phrase that mostly is part of a longer one is
    left out. Returns lang ('und' for null), rank, phrase, a (its count), l and r
    (those of its parts), n (all words of the language) and score. Null texts
    count as empty ones, and every row counts, repeated ones too.
    """
    pass_small_batches(docs.sparkSession)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(_split(docs, shards, block_bytes), "phrase-blocks")
    numbered = materialize(_number_words(blocks.filter("shard IS NOT NULL"), shards, least), "word-ids")
    coded = blocks.filter("shard IS NULL").select("block", "content", "places")
    texts = _store_texts(coded.unionByName(numbered.filter("block IS NOT NULL").select("block", "content", "places")))
    parts = (blocks.agg(F.sum("words")).first()[0] or 0) // BUCKETS + 1
    phrases = _count_phrases(texts, least, parts)
    words = numbered.filter("id IS NOT NULL").select("id", "lang", "word", "n")
    single = words.select(F.col("id").alias("w1"), *[F.lit(0).alias(w) for w in WORDS[1:]], "n")
    counts = materialize(phrases.unionByName(single).select(F.struct(*WORDS).alias("phrase"), "n"), "phrase-counts")

    scored = materialize(_score(counts), "scored-phrases")
    spelled = (
        scored.select("phrase", F.posexplode(F.array(*[f"phrase.{w}" for w in WORDS])).alias("at", "id"))
        .join(words.select("id", "lang", "word"), "id")
        .groupBy("phrase")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("text"))
        .select("phrase", "lang", F.array_join("text.word", " ").alias("text"))
    )
    totals = blocks.filter("shard IS NULL").groupBy("lang").agg(F.sum("words").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    ranked = scored.join(spelled, "phrase").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score"
    )
