"""Phrase counts and scores against a plain count over all texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fightlake.llm import phrases, queries


def plain(docs, least=30, best=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        rows = sorted(rows)[:best]
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(rows, 1)}
    return out


def test_index_lists_every_phrase_with_its_count():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 6, 5000).astype(np.int32)
    index = phrases.PhraseIndex(ids)
    for length in (1, 2, 3, 4):
        words, counts = index.phrases(length)
        got = dict(zip(zip(*(w.tolist() for w in words)), counts.tolist()))
        runs = Counter(tuple(ids[i : i + length].tolist()) for i in range(len(ids) - length + 1))
        assert got == {p: n for p, n in runs.items() if 0 not in p}


def test_small_blocks_and_odd_rows_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "hall", "É", "x\x00y", "the", "汉", "\x1c", "a'b"]
    texts = [" ".join(np.array(words)[rng.integers(0, 10, 60)]) + " new York city hall." * (i % 3) for i in range(150)]
    docs = [(t.replace(" the ", "\tthe, "), ["en", None, "de"][i % 3], str(i)) for i, t in enumerate(texts)]
    docs += [(None, "en", ""), ("", "fr", ""), ("one word", None, ""), (docs[0][0], "en", "same text again")]
    table = spark.createDataFrame(docs, "text string, lang string, word string").repartition(5)
    got = phrases.collocations(table, least=8, best=40, shards=3, block_bytes=2000)
    assert {tuple(r) for r in got.collect()} == plain([d[:2] for d in docs], 8, 40)


def test_rare_phrases_are_not_counted_one_by_one(spark, monkeypatch):
    counted = []
    count = phrases._count_phrases
    monkeypatch.setattr(phrases, "_count_phrases", lambda *args: counted.append(count(*args)) or counted[-1])
    rng = np.random.default_rng(7)
    # Every word is frequent, but of their pairs only one is.
    docs = [(" ".join(f"w{i}" for i in rng.permutation(300)) + " new york", "en") for _ in range(40)]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(4)
    assert {tuple(r) for r in phrases.collocations(table).collect()} == plain(docs)
    assert counted[0].count() == 1


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_words(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_stored_documents(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    got = {tuple(r) for r in queries.phrase_collocations(spark, odd_dir).collect()}
    assert got and got == plain(docs)
