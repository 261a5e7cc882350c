"""Remove passages that repeat across a corpus, keeping the first occurrence.

A document is cut into sentences, which also end with their line; each is
normalised (case, white space) and digested, and digests are grouped over all
documents. The occurrence in the lowest-ranked document stays; all others are
repeats. Neighbouring repeats form one span, and spans of at least `min_words` words are removed.
Offsets always refer to the original text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fightlake.llm.arrays import slices
from fightlake.session import materialize


# Closing quotes and brackets belong to the sentence before them.
_SENTENCE_END = re.compile(r"""\n|[.!?…؟।]["'”’»)\]]*\s+|[。！？]["”’」』）]*""")


def sentence_units(docs: DataFrame) -> DataFrame:
    """(doc_id, unit, start, end, words, digest) of every sentence with words.

    `start` and `end` are code points in the text, without the white space
    around the sentence; `unit` numbers the sentences that have words.
    """

    def run(batches):
        for batch in slices(batches):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                at = unit = 0
                for stop in [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]:
                    sentence = text[at:stop]
                    words = sentence.split()
                    if words:
                        start = at + len(sentence) - len(sentence.lstrip())
                        digest = hashlib.blake2b(" ".join(words).lower().encode(), digest_size=16).digest()
                        out.append((doc, unit, start, at + len(sentence.rstrip()), len(words), digest))
                        unit += 1
                    at = stop
            columns = zip(*out) if out else [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "unit", "start", "end", "words", "digest"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, unit long, start long, end long, words long, digest binary"
    )


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """(doc_id, start, end, words, kept_doc_ids) of every passage to remove.

    Documents rank by doc_id, sentences within them by position; null ids rank
    last. `kept_doc_ids` names the documents that keep the passage's sentences.
    A sentence repeated within one document counts as well. Null and empty texts
    have no passages; rows that repeat a doc_id should be made unique first.
    """
    units = materialize(sentence_units(docs), "units")
    rank = F.struct(F.col("doc_id").isNull().alias("unranked"), "doc_id", "unit")
    firsts = (
        units.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    )
    repeats = units.join(firsts, "digest").filter(~rank.eqNullSafe(F.col("first")))
    order = Window.partitionBy("doc_id").orderBy("unit")
    return (
        repeats.withColumn("run", F.col("unit") - F.row_number().over(order))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.sort_array(F.collect_set("first.doc_id")).alias("kept_doc_ids"),
        )
        .filter(F.col("words") >= min_words)
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` without the passages: text is what stays.

    Lines stay apart, and what stays of one line stays on one line.

    Adds `removed`, the removed spans (start, end) in the original text.
    """
    spans = passages.groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    edges = F.expr(
        "filter(transform(sequence(0, size(removed)), i -> struct("
        "if(i = 0, 0L, try_element_at(removed, i).end) as low,"
        "if(i = size(removed), cast(length(text) as long), try_element_at(removed, i + 1).start) as high)), x -> x.high > x.low)"
    )
    return (
        docs.join(spans, F.col("doc_id") == F.col("span_doc"), "left")
        .drop("span_doc")
        .withColumn("kept_spans", edges)
        .withColumn(
            "kept_texts",
            F.expr("filter(transform(kept_spans, x -> substring(text, cast(x.low + 1 as int), cast(x.high - x.low as int))), x -> x rlike r'\\S')"),
        )
        .withColumn(
            "text",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(
                F.expr(
                    "array_join(transform(kept_texts, (x, i) -> concat("
                    "if(i > 0 and (x rlike r'^\\s*\\n' or kept_texts[i - 1] rlike r'\\n\\s*$'), '\\n', ''),"
                    "regexp_replace(if(i > 0 and kept_texts[i - 1] rlike r'\\s$', ltrim(x), x), r'^\\s*\\n|\\n\\s*$', ''))), '')"
                )
            ),
        )
        .drop("kept_spans", "kept_texts")
    )
