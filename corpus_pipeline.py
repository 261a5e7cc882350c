"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps, with the columns of the documents table; the last returns token ids.
`run` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fightlake.llm import contamination, mixing, quality, simhash, tokens
from fightlake.llm.queries import trusted_documents
from fightlake.session import materialize, scratch_path


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones."""
    return quality.readable_documents(docs, trusted_documents(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_groups(docs, words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out text."""
    return mixing.mixed_documents(docs, block_words=2048)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix and read it back from the token files."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.read_tokens(spark, path)


STAGES = [
    ("readable text", keep_readable),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
