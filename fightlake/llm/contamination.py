"""Find benchmark items inside training documents.

The benchmark items form a BM25 inverted index. Every passage of every
document is a query: a passage is a window of words long enough to hold any
item whole, and the next starts half a window later. Scores are relative: 1
means that the passage has all terms of the item.

Most passages match nothing, and block-max WAND skips them: items lie in
small blocks, each block knows the largest score that a term can add to any
of its items, and a block is opened only if these bounds reach the
threshold. Items above the threshold are then verified: the whole item must
share most of its word pairs with the document's passage, and the question
(all but the last sentence) and the answer (the last sentence) each a good
part of theirs. So an edited word hides no item, and a question alone is none.

The index is small and the corpus is not, so the index travels: it is cut
into shards of a fixed number of items, each held by every task for one pass
over the documents. Texts are never shuffled.
"""

from __future__ import annotations

import pickle
import re
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.llm.arrays import pass_small_batches, slices

# The share of a question's or an answer's word pairs, relative to that of the whole item.
_PART = 0.625
_MARKS = bytes.maketrans(bytes(range(33, 48)) + b":;<=>?@[\\]^_`{|}~", b" " * 32)


# Scripts written without spaces.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")


def terms(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; of scripts without spaces, each character."""
    lower = text.lower()
    data = lower.encode()
    # These scripts begin at three bytes a character.
    if not lower.isascii() and max(data) >= 0xE0:
        data = _UNSPACED.sub(r" \g<0> ", lower).encode()
    return data.translate(_MARKS).split()


def _shingles(words: list[bytes], n: int = 2) -> set[bytes]:
    n = min(n, len(words))
    return {b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def _parts(text: str) -> list[tuple[list[bytes], float]]:
    """An item's words, its question's and its answer's, with the share each must match."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|(?<=[。！？])|\n+", text) if terms(s)]
    parts = [(terms(text), 1.0), (terms(" ".join(sentences[:-1])), _PART), (terms(sentences[-1]), _PART)]
    return [(words, share) for words, share in parts if words]


def _entries(cuts: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given lists, and which of the lists each is from."""
    sizes = cuts[lists + 1] - cuts[lists]
    owner = np.repeat(np.arange(len(lists)), sizes)
    return owner, np.arange(len(owner)) + (cuts[lists] - np.cumsum(sizes) + sizes)[owner]


class ItemIndex:
    """BM25 impacts of one shard of items, relative to each item's own score.

    Holds an entry for each word of each item, sorted by word: `word`, `item`
    and `impact`; and one for each word of each block, with its largest impact.
    """

    def __init__(self, items: list[tuple[int, str]], block: int = 4, k1: float = 1.2, b: float = 0.75):
        words = [terms(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.texts = [text for _, text in items]
        self.sizes = [len(w) for w in words]
        self.window = 2 * max(self.sizes)
        self.vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
        lengths = np.array([len(w) for w in words])
        held = np.fromiter((self.vocabulary[w] for found in words for w in found), np.int64, lengths.sum())
        places, n = np.unique(held * len(items) + np.repeat(np.arange(len(items)), lengths), return_counts=True)
        self.word, self.item = np.divmod(places, len(items))
        holders = np.bincount(self.word)
        rarity = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))
        impact = rarity[self.word] * n * (k1 + 1) / (n + k1 * (1 - b + b * lengths[self.item] / lengths.mean()))
        self.impact = impact / np.bincount(self.item, impact)[self.item]
        lists = np.arange(len(self.vocabulary) + 1)
        self.cuts = np.searchsorted(self.word, lists)
        self.blocks = -(-len(items) // block)
        places, first = np.unique(self.word * self.blocks + self.item // block, return_index=True)
        word, self.block = np.divmod(places, self.blocks)
        self.block_max = np.maximum.reduceat(self.impact, first)
        self.block_cuts = np.searchsorted(word, lists)

    def search(self, words: list[bytes], threshold: float, overlap: float) -> dict[int, tuple[float, int]]:
        """Items found in a document: index of item -> (score, first word of the passage)."""
        find = self.vocabulary.get
        term = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(term >= 0)
        if not at.size:
            return {}
        half = self.window // 2
        steps = -(-len(words) // half)
        # Each half window's distinct terms; a passage is two neighbours.
        pairs = np.unique(at // half * len(self.vocabulary) + term[at])
        step, term = np.divmod(pairs, len(self.vocabulary))
        cuts = np.searchsorted(step, np.arange(steps + 1))
        found: dict[int, tuple[float, int]] = {}
        for low in range(0, steps, 64):
            # One step more, for the passage that starts in the last one.
            high = min(low + 65, steps)
            owner, entry = _entries(self.block_cuts, term[cuts[low] : cuts[high]])
            place = (step[cuts[low] : cuts[high]] - low)[owner] * self.blocks + self.block[entry]
            bounds = np.bincount(place, self.block_max[entry], 66 * self.blocks).reshape(66, -1)
            # Sums in another order may differ in their last digits.
            likely = (bounds[:64] + bounds[1:65] >= threshold - 1e-9).any(axis=1)
            for i in low + np.flatnonzero(likely[: steps - low]):
                inside = np.unique(term[cuts[i] : cuts[min(i + 2, steps)]])
                _, entry = _entries(self.cuts, inside)
                scores = np.bincount(self.item[entry], self.impact[entry])
                for item in np.flatnonzero(scores >= threshold).tolist():
                    score = float(scores[item])
                    if score > found.get(item, (0.0, 0))[0]:
                        place = self._place(item, words, int(i * half), int((i + 2) * half), overlap)
                        if place is not None:
                            found[item] = (score, place)
        return found

    def _place(self, item: int, words: list[bytes], low: int, high: int, least: float) -> int | None:
        """Where in a passage a stretch of twice the item's length has the item.

        Stretches start at multiples of the item's length, so other items, which
        may need longer passages, make no difference.
        """
        size = self.sizes[item]
        starts = range(low // size * size, min(high, len(words)), size)
        return next((i for i in starts if self._overlaps(item, words[i : i + 2 * size], least)), None)

    def _overlaps(self, item: int, passage: list[bytes], least: float) -> bool:
        for words, share in _parts(self.texts[item]):
            part = _shingles(words)
            if len(part & _shingles(passage, min(2, len(words)))) < least * share * len(part):
                return False
        return True


def _build(batches):
    """The pickled index of a shard of items(item_id, text); none for a shard without words."""
    rows = [(r["item_id"], r["text"]) for batch in batches for r in batch.to_pylist()]
    held = sorted((item, text) for item, text in rows if item is not None and terms(text))
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ItemIndex(held))], pa.binary())], ["index"])


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shard_items: int = 4096
) -> DataFrame:
    """(doc_id, item_id, score, first_word) of benchmark items found in documents.

    items(item_id, text). `score` is the best passage's share of the item's
    own BM25 score, `first_word` where the stretch with the item starts. Null or empty
    texts on either side match nothing; rows that repeat a doc_id are
    searched each; other columns are ignored.
    """
    pass_small_batches(docs.sparkSession)
    schema = "doc_id long, item_id long, score double, first_word long"
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.length(F.trim("text")) > 0)
    count = rows.count()
    shards = -(-count // shard_items)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(shard: DataFrame) -> DataFrame | None:
        # A shard has a fixed number of items, so one task builds its index.
        built = shard.repartition(1).mapInArrow(_build, "index binary").collect()
        if not built:
            return None
        index = docs.sparkSession.sparkContext.broadcast(pickle.loads(built[0]["index"]))

        def run(batches):
            for batch in slices(batches):
                out = []
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    found = index.value.search(terms(text or ""), threshold, overlap)
                    out += [(doc, index.value.ids[item], score, at) for item, (score, at) in sorted(found.items())]
                columns = zip(*out) if out else [[]] * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "first_word"]
                )

        return texts.mapInArrow(run, schema)

    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(shards, 1)))
    found = [f for s in range(shards) if (f := search(rows.filter(number == s))) is not None]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that hold no item; rows without an id stay."""
    leaks = find_leaks(docs, items, **settings).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")
