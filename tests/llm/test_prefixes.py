"""The tree of conversation beginnings against plain grouping of all of them."""

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from fightlake.llm import prefixes, queries


def plain(conversations):
    """Group {conv_id: [(role, text), ...]} by every beginning."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return {
        (
            convs[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(convs),
            children[node],
            leaves[node],
            saved[node],
            sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def rebuilt(rows):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    shared = {c: crc32(str(c).encode()) % 4 for c in own}
    return {c: own.get(c - c % 20, [])[: shared[c]] + turns[shared[c] :] for c, turns in own.items()}


@pytest.mark.parametrize("size", [1, 2, 7, 300])
def test_every_parenthesis_finds_its_end(size):
    rng = np.random.default_rng(size)
    bits, depth, left = [1], 1, size - 1
    while depth:
        opens = left and (depth == 1 or rng.random() < 0.5)
        bits.append(int(bool(opens)))
        depth, left = depth + (1 if opens else -1), left - bool(opens)
    want, stack = {}, []
    for i, b in enumerate(bits):
        if b:
            stack.append(i)
        else:
            want[stack.pop()] = i
    tree = prefixes.Parentheses(np.array(bits, np.uint8))
    assert dict(zip(tree.opens.tolist(), tree.find_close().tolist())) == want


@pytest.mark.parametrize("block_turns", [1, 10, 100_000])
def test_tree_equals_plain_grouping_for_any_blocks(spark, block_turns):
    rng = np.random.default_rng(9)
    # Made-up turns: few distinct ones, so that many conversations begin alike or are the same.
    turns = [("user", "a b"), ("user", "a"), ("bot", "a b"), ("", ""), ("bot", " x\ty z ")]
    rows = [(c, int(t), *turns[rng.choice(5, p=[0.7, 0.1, 0.1, 0.05, 0.05])]) for c in range(200) for t in range(rng.integers(1, 7))]
    rows += [(c, None, None, None) for c in range(0, 200, 17)] + [(21, 0, "user", "a b")] * 2 + [(1000 + c, 0, "user", "only") for c in range(1, 9)]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "conv_id long, turn int, role string, text string, words long").repartition(4)
    got = prefixes.prefix_tree(prefixes.with_shared_openings(table), block_turns).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain(rebuilt(rows))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_tree(prefixes.with_shared_openings(none)).collect() == []


def test_stored_conversations(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = queries.conversation_prefixes(spark, odd_dir).collect()
    assert set(map(tuple, got)) == plain(rebuilt(rows))
