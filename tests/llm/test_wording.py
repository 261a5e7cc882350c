"""Word perplexity against the same model computed over plain lists."""

import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from fightlake.llm import wording
from fightlake.llm.packed import pack_numbers
from fightlake.session import materialize


def pairs_of(text):
    words = [None, *(text or "").lower().split()]
    return list(zip(words[-1:] + words, words))


def plain_model(texts):
    """The probability of a word after another, by all texts of one half."""
    n = Counter(pair for text in texts for pair in pairs_of(text))
    follows, after = Counter(word for _, word in n), defaultdict(list)
    for (before, _), times in n.items():
        after[before].append(times)

    def cuts(times):
        return [0.0, *wording.discounts(*[list(times).count(k) for k in (1, 2, 3, 4)])]

    pair_cuts, word_cuts = cuts(n.values()), cuts(follows.values())
    left = sum(word_cuts[min(k, 3)] for k in follows.values()) / len(n) / (len(follows) + 1)

    def probability(before, word):
        k = follows[word]
        lower = (k - word_cuts[min(k, 3)]) / len(n) + left
        if before not in after:
            return lower
        k, uses = n[before, word], sum(after[before])
        return (k - pair_cuts[min(k, 3)] + sum(pair_cuts[min(t, 3)] for t in after[before]) * lower) / uses

    assert np.isclose(sum(probability(None, w) for w in [*follows, "never seen"]), 1)
    return probability


@pytest.mark.parametrize("block_bytes", [32 << 20, 1])
def test_perplexity_equals_the_model_over_plain_lists(spark, block_bytes):
    # Made-up texts of few words, so that pairs come often; with copies and odd rows.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, rng.integers(1, 60)) % 40) for _ in range(120)]
    texts += [texts[0], texts[0], "", None, "never seen", "w1 " * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    ids = {r.doc_id: r.id for r in docs.select("doc_id", wording.text_id(docs.text).alias("id")).collect()}
    trusted = {ids[i] for i in range(80)}
    models = [plain_model([t for i, t in enumerate(texts) if ids[i] in trusted and ids[i] & 1 == half]) for half in (0, 1)]
    want = {ids[i]: np.exp(-np.mean([np.log(models[1 - (ids[i] & 1)](*pair)) for pair in pairs_of(t)])) for i, t in enumerate(texts)}
    named = spark.createDataFrame([(i,) for i in trusted], "id long")
    got = {r.id: r.word_perplexity for r in wording.word_perplexity(docs, named, block_bytes).collect()}
    assert got.keys() == want.keys()
    assert all(np.isclose(got[i], want[i], rtol=1e-4) for i in want)


def test_without_trusted_text_there_is_no_perplexity(spark):
    docs = spark.createDataFrame([("some words",), (None,)], "text string")
    for rows in (docs, docs.limit(0)):
        got = wording.word_perplexity(rows, spark.createDataFrame([], "id long")).collect()
        assert len(got) == rows.count() and all(r.word_perplexity is None for r in got)


def test_a_task_holds_little_more_than_its_block():
    # Made-up text in which nearly every pair of words is new.
    rng = np.random.default_rng(2)
    words = np.append(wording._MARK, rng.integers(1, 1 << 63, 200_000, np.uint64))
    codes = np.append(0, rng.integers(1, len(words), 2_000_000))
    row = {"block": 0, "ids": [2], "words": words.tobytes(), "codes": pack_numbers(codes), "trusted": [2]}
    tracemalloc.start()
    block = wording._Block(row)
    sent = wording._messages(0, block.keys, [np.ones(len(block.keys), int)], 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(block.keys) > 1_900_000 and peak < 60 * len(codes)
    assert sent.nbytes < 6 * len(block.keys)


def test_finished_steps_leave_no_shuffle_files(spark):
    folder = Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    before = set(folder.rglob("shuffle_*.data"))
    materialize(spark.range(1_000_000).repartition(3), "rows")
    assert not set(folder.rglob("shuffle_*.data")) - before
