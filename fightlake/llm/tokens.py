"""Token-id tables in Parquet: one list of ids per document.

Documents are range-partitioned and sorted by id, so files, row groups and
pages hold ascending ids; readers that want a few documents or only the
metadata skip the rest by Parquet's column and page indexes. The id lists
are dictionary-encoded (16 bits an id for a vocabulary of up to 65,536) or
delta-encoded.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from fightlake.llm.arrays import pass_small_batches, slices


# What a word may end with and be split from.
TAIL = "!#$%&()*+,-./:;=?@[]^_{|}~"


class TextEncoder:
    """Encodes texts to token ids.

    A tokenizer that drops white space encodes each word on its own. Words
    repeat, so they are encoded once and looked up afterwards: up to `keep`
    words stay between calls. Other tokenizers encode whole texts.
    """

    def __init__(self, spec: str, keep: int = 400_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.keep = keep
        self.words: dict[str, bytes] = {"": b""}
        alone = [self._ids(w) for w in ("0", "a", ",", "b")]
        self.by_word = (
            len(alone[0]) == 4
            and self._ids("a ,\n 0\tb") == alone[1] + alone[2] + alone[0] + alone[3]
            and self._ids("AB,.") == self._letters("ab") + self._ids(",.")
        )
        self.mark = np.frombuffer(alone[0], "<u4")[0]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Lower-case ASCII letters need no normalizing or splitting, which takes half the time."""
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode many words in a call, with a digit that none of them has between."""
        out = []
        for low in range(0, len(words), 10_000):
            text = " 0 ".join(words[low : low + 10_000])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.mark)).tolist() + [4 * len(ids)]
            starts = [0, *(e + 4 for e in ends[:-1])]
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip(starts, ends)]
        return out

    def _learn(self, new: list[str]) -> None:
        """Add words; marks after a word of letters are encoded apart from it."""
        known: dict[str, bytes] = {}
        others, ends = [], []
        for word in new:
            stem = word.rstrip(TAIL)
            if stem.isascii() and stem.isalpha():
                stem = stem.lower()
                if stem not in known:
                    known[stem] = self.words.get(stem) or self._letters(stem)
            elif not unicodedata.normalize("NFC", stem.lower()).isalpha():
                # Some letters turn into a letter and a mark, which joins the marks after it.
                stem = word
            ends.append((stem, word[len(stem) :]))
            if stem not in known:
                known[stem] = b""
                others.append(stem)
        apart = [w for w in others if "0" in w or "<" in w]
        known.update((w, self._ids(w)) for w in apart)
        others = [w for w in others if not ("0" in w or "<" in w)]
        if others:
            known.update(zip(others, self._together(others), strict=True))
        tails = {tail: self._ids(tail) for tail in {tail for _, tail in ends}}
        self.words.update((word, known[stem] + tails[tail]) for word, (stem, tail) in zip(new, ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of each text's ids; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            lists = [np.array(f.ids, "<u4") for f in found]
            return np.concatenate([np.zeros(0, "<u4"), *lists]), np.array([len(x) for x in lists], np.int64)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.words]
        self._learn(new)
        found = [self.words[w] for w in words]
        if len(self.words) > self.keep:
            for word in new:
                del self.words[word]
        # Word number i of the dictionary has `sizes[i]` ids from `starts[i]` on.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        place = np.repeat(starts[codes] - ends[:-1], sizes[codes])
        place += np.arange(len(place))
        return np.frombuffer(b"".join(found), "<u4")[place], np.diff(ends[split.offsets.to_numpy()])


_encoders: dict[str, TextEncoder] = {}


def _encoder(spec: str, reuse: bool) -> TextEncoder:
    """An encoder for one task, or the one that the Python worker keeps for all."""
    if not reuse:
        return TextEncoder(spec, keep=100_000)
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = TextEncoder(spec)
    return _encoders[spec]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    reuse_encoders: bool = False,
) -> None:
    """Encode every text and write `path` as a table that `read_tokens` reads.

    Each document's ids end with `end_id`; a null text has no other. Rows go
    by ascending doc_id, nulls first; rows that share an id go by their text.
    `lang` and `source`, where there are such columns, are stored beside the
    ids; other columns are not. With `reuse_encoders`, Python workers keep
    their encoder and its words after a task: faster, but some 200 MB for each
    worker stay in use until the session ends.
    """
    pass_small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def run(batches):
        encoder, part, done = _encoder(spec, reuse_encoders), TaskContext.get().partitionId(), 0
        for batch in slices(batches, 4 << 20):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).view(np.int32)
            counts += 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            parts = pa.array(np.full(len(counts), part, np.int32))
            starts = pa.array(done + offsets[:-1])
            done += int(offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("metadata"), parts, starts, pa.array(counts), lists],
                ["doc_id", "metadata", "part", "start_in_part", "n_tokens", "token_ids"],
            )

    kept = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*kept).alias("metadata"))
    encoded = (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            run,
            "doc_id long, metadata struct<lang: string, source: string>, part int, start_in_part long, n_tokens long, token_ids array<int>",
        )
    )
    options = {"parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes}
    if encoding == "delta":
        options |= {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"}
    encoded.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with `start`, the number of ids in all rows before.

    Only the columns that the caller selects are read from the files.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    bases = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", "metadata", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows from `read_tokens`."""

    def run(batches):
        for batch in batches:
            lists = batch.column("token_ids")
            data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(), "<i4")).cast("B")
            ends = 4 * np.cumsum(lists.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            sums = [zlib.crc32(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
