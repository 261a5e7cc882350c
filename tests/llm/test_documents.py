"""Document operators against brute force on small rows and on stored ones."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fightlake.llm import contamination, lines, mixing, passages, personal, quality, queries, simhash, tokens
from fightlake.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def table(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), more.get("source", "a"), 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark, odd_dir, stored):
    got = {r.doc_id: r for r in queries.near_duplicates(spark, odd_dir).collect()}
    prints = {i: plain_fingerprint(t) for i, t in stored.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    firsts = {}
    for i in sorted(prints):
        firsts.setdefault(prints[i], i)
    near = [(a, b) for a, b in combinations(firsts, 2) if (a ^ b).bit_count() <= 3]
    links = [(firsts[a], firsts[b]) for a, b in near] + [(i, firsts[p]) for i, p in prints.items()]
    assert {i: r.component_id for i, r in got.items()} == components(prints, links)


@pytest.mark.parametrize("tile", [3, 4096])
def test_chained_fingerprints_form_one_group(spark, tile):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-(2**63), 2**63, 40)]
    rows = [(100 * k + i, p ^ ((1 << 3 * i) - 1)) for k, p in enumerate(base) for i in range(12)]
    edges = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), tile=tile).collect()
    got = components([i for i, _ in rows], edges)
    assert got == {i: i // 100 * 100 for i, _ in rows}
    assert len(edges) < 20 * len(rows)


@pytest.mark.parametrize("texts", [[], [None], ["", None, " \n", "a b", "A  b"]])
def test_near_duplicates_of_odd_rows(spark, texts):
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups == {i: 3 if t and t.strip() else 0 for i, t in enumerate(texts)}


def test_token_table_equals_whole_text_encoding(spark, odd_dir, stored):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_table(spark, odd_dir).collect()}
    start, want = 0, {}
    for i in sorted(stored):
        ids = whole.encode(stored[i], add_special_tokens=False).ids + [1]
        want[i] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


# Made-up texts that are hard for an encoder that works word by word.
HARD = [
    "It's 100 <|endoftext|> a<|ENDOFTEXT|>b, c.d, x.. y., .,",
    "été ́a a\xa0b c ΣΑΣ İstanbul a\x1cb\x85c",
    "Abc.%% İ-- \u0958.. abc?! x<y >z$",
    "don't WE'LL they'Re 0 0.0 a0b 漢字かな 🙂🙂, ½ ² ٣",
    "",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_hard_texts_survive_a_round_trip(spark, name, encoding):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(table(spark, HARD), path, file, encoding=encoding)
    whole = Tokenizer.from_file(file)
    got = {r.doc_id: r.token_ids for r in tokens.read_tokens(spark, path).collect()}
    assert got == {i: whole.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(HARD)}


def plain_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and personal.luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(rules.values()) for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found)


# Made-up addresses and numbers.
PRIVATE = [
    "a@b.c-d@e.f x@@y.z @q.r s@t u.v@w..x a.b+c%d_e@f-g.h.i.",
    "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1.2.3 12.3.4.5x",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114111 5 5 5",
    "+1 (555) 010-9999 +12 34 +1234567890123456 ++49 30 1234567 +5.",
    "é🙂 me@x.io, 10.0.0.1; +44 20 7946 0958",
]


def test_pattern_spans_equal_plain_patterns(stored):
    for text in [*PRIVATE, *stored.values()]:
        assert personal.pattern_spans(text) == plain_spans(text)


def test_personal_data_keeps_pattern_matches(spark, odd_dir, stored):
    rows = queries.personal_data(spark, odd_dir).collect()
    assert len(rows) == len(stored)
    for r in rows:
        base = [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(stored[r.doc_id])]
        assert r.base_sha256 == sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""} and r.n_email == sum(b.startswith("email") for b in base)


def test_span_model_finds_numbers_written_in_another_way(spark):
    # Made-up numbers and addresses; the last document has none that a pattern finds.
    texts = [f"call +1 (555) 010-{1000 + i} or write to user{i}@mail.example from 10.0.0.{i} in 20{i:02}" for i in range(60)]
    rows = personal.personal_spans(table(spark, [*texts, "call (555) 010-1234 today, version 2.0 of 2024", None])).collect()
    added = {r.doc_id: [(s.start, personal.KINDS[s.kind], s.end) for s in r.added] for r in rows}
    assert added.pop(60) == [(5, "phone", 19)]
    assert not any(added.values())


def test_most_likely_division_beats_all_others():
    model = personal.SpanModel(np.random.default_rng(3).normal(size=(4, len(personal.span_features("")))))
    text = "+1 (555) 010-1234 4111 1.2.3.4 a@b.c"
    n, spans = personal._candidates(text)
    scores = np.array([personal.span_features(text[a:b]) for *_, a, b in spans], float) @ model.weights.T

    def best(i):
        return 0.0 if i == n else max([best(i + 1), *(scores[k].max() + best(s[1]) for k, s in enumerate(spans) if s[0] == i)])

    at = {(a, b): k for k, (*_, a, b) in enumerate(spans)}
    assert np.isclose(sum(scores[at[a, b], kind] for a, kind, b in model.best_spans(text)), best(0))


def plain_lines(docs):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in docs.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        every = text.split("\n")
        kept = [x for x in every if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(every), len(every) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_repeated_lines_stay_in_their_first_document(spark, odd_dir, stored):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.repeated_lines(spark, odd_dir).collect()}
    assert got == plain_lines(stored)


def test_line_index_forgets_removed_documents(spark):
    texts = [f"shared line {i % 7}\nown line number {i}\nshort\nMIXED case line {i % 3} " for i in range(40)]
    docs = table(spark, texts)
    first, rest = docs.filter("doc_id < 15"), docs.filter("doc_id >= 15")
    index = lines.add_documents(lines.empty_index(spark, 2), rest)
    index = lines.add_documents(index, first)

    def kept(index, docs):
        rows = lines.drop_lines(docs, lines.repeated_lines(index)).collect()
        return {r.doc_id: (r.n_lines, r.n_dropped, sha256(r.text.encode()).hexdigest()) for r in rows}

    assert kept(index, docs) == plain_lines(dict(enumerate(texts)))
    index = lines.remove_documents(index, first)
    assert kept(index, rest) == plain_lines({i: t for i, t in enumerate(texts) if i >= 15})
    index = lines.add_documents(index, first)
    assert kept(index, docs) == plain_lines(dict(enumerate(texts)))


def test_repeated_passages_equal_plain_grouping(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [f"intro\n{long}\nend", f"other\n  {long.upper()} \n\nend", "no repeats here", f"{long}\n{long}", None, ""]
    found = passages.repeated_passages(table(spark, texts))
    got = {(r.doc_id, r.start, r.end): r.kept_doc_ids for r in found.collect()}
    n = len(long)
    assert got == {(1, 8, 8 + n + 6): [0], (3, 0, 2 * n + 1): [0]}
    kept = {r.doc_id: r.text for r in passages.remove_passages(table(spark, texts), found).collect()}
    assert kept == {0: texts[0], 1: "other", 2: texts[2], 3: "", 4: None, 5: ""}


def test_passages_inside_edited_lines_are_found(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(20)) + "." for c in "abc")
    texts = [f"{first} {second} {third}", f"Start here. {first} {second} {third.replace('c9', 'new')}\nnext", f"x.\n{second} {third}\n  y"]
    found = passages.repeated_passages(table(spark, texts))
    got = {(r.doc_id, r.start, r.end, r.words) for r in found.collect()}
    n = len(f"{first} {second}")
    assert got == {(1, 12, 12 + n, 40), (2, 3, 3 + len(f"{second} {third}"), 40)}
    kept = {r.doc_id: r.text for r in passages.remove_passages(table(spark, texts), found).collect()}
    assert kept == {0: texts[0], 1: f"Start here. {third.replace('c9', 'new')}\nnext", 2: "x.\n  y"}


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = (rest - sum(full.values())) / max(1, sum(weight[s] for s in free))
        over = {s: 2.0 * sizes[s] for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= over


def test_mix_meets_its_targets(spark, odd_dir, stored):
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.mix_sources(spark, odd_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in stored.items()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size
    want = plain_targets(sizes)
    for r in rows:
        assert np.isclose(r.target, want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 0.03 * sizes[s] + 1 for s in sizes)
    again = queries.mix_sources(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mixed_documents_hold_the_words_taken(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.integers(0, 400))), "en", "ab"[i % 2], 0, "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "a b", None, None, None, None), (99, None, "en", None, 1, "x")], SCHEMA + ", shard string")
    settings = {"block_words": 32, "shard_blocks": 16}
    taken = {r.doc_id: r.taken for r in mixing.taken_words(docs, **settings).collect()}
    mixed = mixing.mixed_documents(docs, **settings)
    assert mixed.columns == docs.columns
    words, by_doc = Counter(), Counter()
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        words.update(r.text.split())
        by_doc[r.doc_id] += len(r.text.split())
    assert by_doc == Counter({i: n for i, n in taken.items() if n})
    assert max(words.values()) == 2


def test_blocks_of_very_large_sources(spark):
    size, blocks = 500 * 10**9, 10**9 - 1
    row = spark.range(1).selectExpr(f"{size}L as size", f"{blocks}L as blocks")
    found = row.selectExpr(mixing._scaled("size", "blocks", "size", less=1), mixing._scaled("blocks - 1", "size", "blocks")).first()
    assert tuple(found) == ((size * blocks - 1) // size, (blocks - 1) * size // blocks)


def test_quotas_are_split_exactly():
    quotas = np.array([500, 0, 30, 7])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert (dealt.sum(axis=0) == quotas).all() and dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def test_quality_on_documents_held_out_from_training(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    trusted = labels.filter("quality = 1 AND toxic = 0").filter(~held_out).select("doc_id")
    kept = {r.doc_id for r in quality.readable_documents(docs, trusted).select("doc_id").collect()}
    rows = labels.filter(held_out).collect()
    good = [r.doc_id in kept for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.doc_id in kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1


@pytest.mark.parametrize("first_letter, gap", [("a", " "), ("а", " "), ("一", "")])
def test_quality_needs_known_words_in_a_likely_order(spark, first_letter, gap):
    # Made-up languages in three scripts: each word has three that may follow it.
    rng = np.random.default_rng(3)
    letters = [chr(ord(first_letter) + i) for i in range(26)]
    spell = lambda: "".join(rng.choice(letters, 5)) if gap else chr(ord(first_letter) + int(rng.integers(5000)))
    words = [spell() for _ in range(300)]
    follow = rng.integers(0, 300, (300, 3))

    def prose(at=0):
        return [words[at := follow[at, rng.integers(3)]] for _ in range(200)]

    texts = [gap.join(prose()) for _ in range(120)]
    shuffled = [gap.join(rng.permutation(prose())) for _ in range(10)]
    gibberish = [gap.join(spell() for _ in range(200)) for _ in range(10)]
    docs = table(spark, texts + shuffled + gibberish)
    kept = {r.doc_id for r in quality.readable_documents(docs, spark.range(100).toDF("doc_id")).collect()}
    assert len(kept & set(range(120))) >= 117 and not kept & set(range(120, 140))


def test_model_is_a_distribution_over_the_next_symbol(spark):
    model = quality.train(table(spark, ["the cat sat on the mat. The dog, too!", "a b a b", None, ""]))
    assert np.allclose(np.exp(model.astype(float)).reshape(-1, quality.SYMBOLS).sum(axis=1), 1, atol=1e-4)


@pytest.mark.parametrize("settings", [{}, {"max_broadcast_ids": 10}])
def test_spelling_is_learned_from_all_trusted_documents(spark, settings):
    # Made-up texts of one short word each.
    docs = spark.range(250_000).selectExpr("id AS doc_id", "translate(id, '0123456789', 'aeioubcdfg') AS text", "'xx' AS lang")
    trusted = docs.filter("doc_id < 240000")
    model, *_ = quality.fit(docs, trusted.select("doc_id"), **settings)
    assert np.allclose(model.value, quality.train(trusted), atol=1e-6)


@pytest.mark.parametrize("trusted", [[], [(0,)], [(None,)]])
def test_quality_of_odd_rows(spark, trusted):
    docs = table(spark, ["some plain words", "", None, "more plain words"]).withColumn("limit", F.lit("x"))
    kept = quality.readable_documents(docs, spark.createDataFrame(trusted, "doc_id long"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} <= {0, 3}


def test_leaked_items_are_found_and_other_documents_are_not(spark, sf_mid):
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf_mid).collect()}
    assert got == {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}


def test_leaks_with_an_edited_answer_are_found(spark):
    # Made-up benchmark items.
    question = "Which of the two old bridges over the northern river was closed to carts after the great flood of that year?"
    answers = ["The narrow stone bridge near the mill was closed first.", "The wooden bridge was first."]
    items = spark.createDataFrame([(i, f"{question} {a}") for i, a in enumerate(answers)], "item_id long, text string")
    texts = [f"{question} The narrow stone bridge beside the mill was closed first.", f"{question} The wooden gate was first.", f"{question} Nobody knows."]
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(table(spark, texts), items).collect()}
    assert {(0, 0), (1, 1)} <= got and not {d for d, _ in got} & {2}


def test_block_bounds_skip_no_item_above_the_threshold():
    rng = np.random.default_rng(2)
    vocabulary = [f"t{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(vocabulary, rng.integers(4, 12)))) for i in range(30)]
    index = contamination.ItemIndex(items)
    impact = np.zeros((len(index.vocabulary), len(items)))
    impact[index.word, index.item] = index.impact
    words = [w.encode() for w in rng.choice(vocabulary, 3000)]
    want, half = {}, index.window // 2
    for at in range(0, len(words), half):
        inside = {index.vocabulary[w] for w in words[at : at + 2 * half] if w in index.vocabulary}
        for item, score in enumerate(impact[sorted(inside)].sum(axis=0)):
            if score >= 0.5:
                want[item] = max(want.get(item, 0), score)
    got = {item: score for item, (score, _) in index.search(words, 0.5, 0.0).items()}
    assert got.keys() == want.keys() and all(np.isclose(got[i], want[i], atol=1e-5) for i in want)


def test_index_grows_with_the_words_of_its_items():
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(2000)]
    index = contamination.ItemIndex(items)
    assert sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray)) < 100 * 12 * 2000
    assert index.search(items[7][1].encode().split(), 0.6, 0.8).keys() == {7}


@pytest.mark.parametrize("texts", [[], [None, "", "no leak here at all"]])
def test_no_leaks_in_odd_rows(spark, texts):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "null id"), (3, "what is this? an item.")], "item_id long, text string")
    assert contamination.find_leaks(table(spark, texts), items).count() == 0
    assert contamination.find_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_items_in_scripts_without_spaces_are_found(spark):
    # Made-up benchmark item and text.
    item = "哪一种方法可以减少数据在网络上的移动？先在本地合并相同的键，再发送结果。"
    docs = table(spark, ["今天的天气很好我们去公园散步" + item + "晚上回家吃饭然后看书", "今天的天气很好我们去公园散步晚上回家吃饭"])
    assert [r.doc_id for r in contamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [0]


def test_a_long_item_changes_no_other_items_result(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(40)]
    short = " ".join(words[:20]) + ". " + " ".join(words[20:]) + "."
    # The item's word pairs, 300 other words apart, are no leak.
    scattered = " ".join(f"{a} {b} " + " ".join(f"x{n}" for n in rng.integers(0, 9999, 300)) for a, b in zip(words, words[1:]))
    docs = table(spark, [scattered, "some words before " + short + " and after"])
    long = " ".join(f"y{n}" for n in rng.integers(0, 9999, 12_000)) + ". End of it."
    for items in ([(1, short)], [(1, short), (2, long)]):
        found = contamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1)]


def test_mix_keeps_rows_without_an_id_and_columns_of_any_name(spark):
    rows = [(None, f"text number {i} " * 20, "en", "a", 0, i) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA + ", piece int")
    mixed = mixing.mixed_documents(docs, share=1.0, most=1.0, block_words=8)
    assert mixed.columns == docs.columns
    assert {r.piece for r in mixed.select("piece").collect()} == set(range(30))


def test_quotas_beyond_a_billion_blocks_are_split():
    quotas = np.array([3 * 10**10 + 7, 5, 10**9], np.int64)
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert dealt.sum(axis=1).max() < 1.01 * quotas.sum() / 7


def test_spans_of_a_long_log_are_found_in_linear_time(spark):
    line = "made-up host 10.0.0.1 user a@b.example\n"
    found = personal.personal_spans(table(spark, [line * 40_000])).selectExpr("size(found) n").collect()
    assert found[0].n == 80_000
