"""Byte-level BPE against the tokenizer library on whole texts."""

import os
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fightlake.llm import bytepairs, packed, queries

RANKS = bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
PLAIN = tiktoken.Encoding("plain", pat_str=bytepairs.PATTERN, mergeable_ranks=RANKS, special_tokens={})
WORD = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=RANKS, special_tokens={})


def ids_of(text):
    return np.array(PLAIN.encode_ordinary(text or ""), "<u4").tobytes()


# Made-up texts with white space of all kinds, marks, scripts and odd characters.
ODD = [
    None,
    "",
    " ",
    "a  b\n\n c\t\x1c\x1d \x85\xa0　x",
    "It's we'll I'D 12345 ١٢٣ ½ <|endoftext|> don't",
    "汉字かな한국어 Ёжик é \U0001f468‍\U0001f469‍\U0001f467 \x00\x7f",
    "ab " * 50_000 + "x" * 100_000,
]


def test_ids_and_texts_equal_the_library(spark):
    rows = [(i, t, "a", i) for i, t in enumerate(ODD * 3)] + [(None, "no id", "b", 1), (1, "same id", "c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, block long").repartition(3)
    # Blocks of a few documents share words, and few shards hold them.
    found = bytepairs.decode(bytepairs.encode(docs, RANKS, shards=3, block_bytes=100), RANKS).collect()
    got = sorted((r.doc_id or -1, bytes(r.token_ids), bytes(r.decoded)) for r in found)
    assert got == sorted((i or -1, ids_of(t), (t or "").encode()) for i, t, _, _ in rows)


def test_empty_table_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bytepairs.encode(none, RANKS).collect() == []
    assert [r.decoded for r in bytepairs.decode(spark.createDataFrame([(None,), (bytearray(),)], "token_ids binary"), RANKS).collect()] == [None, b""]


def test_stored_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.byte_pairs(spark, odd_dir).collect()}
    assert got == {i: (len(ids_of(t)) // 4, sha256(ids_of(t)).hexdigest(), sha256((t or "").encode()).hexdigest()) for i, t in texts.items()}


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_words_are_split_as_by_the_library(text):
    split = bytepairs.split_pattern(bytepairs.PATTERN)
    words = [w for found in bytepairs._words(split, text, at_once=5) for w in found]
    assert "".join(words) == text
    assert [i for w in words for i in WORD.encode_ordinary(w)] == PLAIN.encode_ordinary(text)


@pytest.mark.parametrize("words", [[], [""], ["", "a", "é", "汉字", "a\x00b"]])
def test_packed_words_and_numbers_come_back(words):
    assert packed.unpack_words(packed.pack_words(words)) == words
    numbers = np.array([0, 1, 2**32 - 1, 65536], "<u4")[: len(words)]
    assert packed.unpack_numbers(packed.pack_numbers(numbers)).tolist() == numbers.tolist()
