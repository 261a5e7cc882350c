"""The operators over a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.llm import bytepairs, contamination, lines, mixing, passages, personal, phrases, prefixes, quality, simhash, tokens, vectors
from fightlake.session import scratch_path

# Documents whose lines one task indexes, about ten keys each.
DOCS_PER_SHARD = 10_000


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id) of the documents labelled as good and not toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 AND toxic = 0").select("doc_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(_documents(spark, folder))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets, lengths and checksums of all documents' token ids, read back from the files."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(_documents(spark, folder), path, tokenizer, reuse_encoders=True)
    return tokens.token_checksums(tokens.read_tokens(spark, path))


def readable_text(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read like trusted text, with their perplexity."""
    return quality.readable_scores(_documents(spark, folder), trusted_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    spans = personal.personal_spans(_documents(spark, folder))
    kinds = enumerate(personal.KINDS)
    return spans.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, s -> s.kind = {number})) as long)").alias(f"n_{kind}") for number, kind in kinds],
        F.sha2(personal.spans_text(F.col("found")), 256).alias("base_sha256"),
        personal.spans_text(F.concat("found", "added")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contamination.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when lines stay only in the first document that has them."""
    docs = _documents(spark, folder)
    index = lines.add_documents(lines.empty_index(spark, max(1, docs.count() // DOCS_PER_SHARD)), docs)
    kept = lines.drop_lines(docs, lines.repeated_lines(index))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates of the same label, and its group."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to remove because a document before has them."""
    return passages.repeated_passages(_documents(spark, folder))


def byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of each document's byte-level BPE ids, and of the text they decode to."""
    ranks = bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bytepairs.decode(bytepairs.encode(_documents(spark, folder), ranks), ranks).select(
        "doc_id",
        F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_documents(spark, folder))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of beginnings that conversations share, and the words that sharing saves."""
    return prefixes.prefix_tree(prefixes.with_shared_openings(spark.read.parquet(f"{folder}/conversations.parquet")))
