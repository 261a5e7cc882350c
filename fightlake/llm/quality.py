"""Keep documents that read like trusted text, by language-model perplexity.

Two models judge a document: one its spelling, the other its words and their
order (see `wording`). The spelling model is an interpolated modified Kneser-Ney model over symbols: letters,
classes of other characters, and one symbol for a word that repeats the word
before it. Its n-grams are counted over all trusted text, sharded by n-gram,
and joined with the totals of their contexts. There are 36 symbols and four
orders, so the finished model has a fixed size however much text it is
counted from, and documents are scored where they are read.

A document is kept if neither perplexity is far above a high quantile of that
of the trusted documents in its language.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.llm.arrays import pass_small_batches, slices
from fightlake.llm.wording import discounts, text_id, word_perplexity
from fightlake.session import materialize

ORDER = 4
SYMBOLS = 36
REPEATED = b"\xff"
# Text scored at once; the arrays for it take some 30 times as much memory.
SLICE_BYTES = 2 << 20


def _symbol(byte: int) -> int:
    """0 stands before a text, 1-26 are letters, the rest are classes."""
    char = chr(byte)
    if char in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(char)
    classes = (string.ascii_uppercase, string.digits, string.whitespace, ".", ",")
    for number, chars in enumerate(classes, 27):
        if char in chars:
            return number
    if byte == REPEATED[0]:
        return 35
    return 32 if byte < 128 else 33 if byte < 192 else 34


_TABLE = bytes(map(_symbol, range(256)))
# In contexts a repeated word looks like any other word's last letter, so that
# each repeat is as unlikely as the first, however long the run.
_CONTEXT = bytes([5 if s == 35 else s for s in range(256)])


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram number at every symbol of the texts, and where texts start and end."""
    coded = []
    for text in texts:
        words = text.split(b" ")
        marked = [REPEATED if word == last else word for word, last in zip(words, [None, *words])]
        coded.append(b" ".join(marked).translate(_TABLE))
    pad = bytes(ORDER - 1)
    joined = pad.join([b"", *coded])
    symbols = np.frombuffer(joined, np.uint8).astype(np.int32)
    context = np.frombuffer(joined.translate(_CONTEXT), np.uint8).astype(np.int32)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    number = np.zeros(max(0, len(symbols) - ORDER + 1), np.int32)
    for place in range(ORDER):
        number = number * SYMBOLS + (context, symbols)[place == ORDER - 1][place : len(symbols) - ORDER + 1 + place]
    return number, starts, starts + sizes


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n): how often each n-gram of the highest order occurs."""

    def run(batches):
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in slices(batches, SLICE_BYTES):
            number, starts, ends = grams([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            inside = np.zeros(len(number) + 1, np.int8)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            total += np.bincount(number[np.cumsum(inside[:-1]) > 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def train(texts: DataFrame) -> np.ndarray:
    """Log-probability of the last symbol of every possible n-gram."""
    level = materialize(count_grams(texts), "gram-counts")
    levels = level.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count the symbols that an n-gram follows, not its uses.
        level = level.groupBy((F.col("gram") % SYMBOLS**order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        levels = levels.unionByName(level.withColumn("order", F.lit(order)))
    levels = materialize(levels.withColumn("context", F.expr(f"gram div {SYMBOLS}")), "gram-levels")
    few = {(r.order, r.n): r.grams for r in levels.filter("n <= 4").groupBy("order", "n").agg(F.count(F.lit(1)).alias("grams")).collect()}
    cuts = np.zeros((ORDER + 1, 4))
    for order in range(1, ORDER + 1):
        cuts[order, 1:] = discounts(*[few.get((order, n), 0) for n in (1, 2, 3, 4)])
    table = F.array(*[F.array(*map(F.lit, row)) for row in cuts.tolist()])
    cut = levels.withColumn("discount", table[F.col("order")][F.least(F.col("n"), F.lit(3)).cast("int")])
    totals = cut.groupBy("order", "context").agg(F.sum("n").alias("total"), F.sum("discount").alias("saved"))
    shares = cut.join(totals, ["order", "context"]).select(
        "order", "gram", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"), (F.col("saved") / F.col("total")).alias("rest")
    )
    # At most 36 + 36**2 + 36**3 + 36**4 rows, whatever the size of the corpus.
    rows = shares.toArrow()
    order, gram, context, share, rest = (rows.column(i).to_numpy() for i in range(5))
    lower = np.full(1, 1 / SYMBOLS)
    for n in range(1, ORDER + 1):
        here = order == n
        left = np.ones(SYMBOLS ** (n - 1))
        left[context[here]] = rest[here]
        lower = np.repeat(left, SYMBOLS) * (np.tile(lower, SYMBOLS) if n > 1 else lower)
        lower[gram[here]] += share[here]
    return np.log(np.maximum(lower, 1e-12)).astype(np.float32)


def perplexity(text: Column, model: Broadcast) -> Column:
    """Perplexity of each symbol of a text under a model; null for a text without any."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], SLICE_BYTES):
            number, starts, ends = grams([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            sums = np.concatenate([[0.0], np.cumsum(model.value[number], dtype=np.float64)])
            sizes = ends - starts
            mean = (sums[np.minimum(ends, len(number))] - sums[np.minimum(starts, len(number))]) / np.maximum(sizes, 1)
            parts.append(pa.array(np.exp(-mean), mask=sizes == 0))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.float64())

    return score(text)


def fit(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, tolerance: float = 1.5, max_broadcast_ids: int = 1_000_000
) -> tuple[Broadcast, DataFrame, DataFrame, DataFrame]:
    """Learn from the trusted documents how their language reads.

    trusted(doc_id). A language's limits are `tolerance` times the `quantile` of
    its trusted documents. Both models count all trusted text. Up to
    `max_broadcast_ids` ids of trusted documents go to every task, and the
    spelling is counted where texts are read; with more of them, each text is
    shuffled once. Returns the symbol model; the word perplexity of
    each text; limits(lang, limit, word_limit), where the row with a null
    language holds for documents without a language and for languages without
    trusted text; and scores(doc_id, lang, perplexity, word_perplexity) of all
    documents.
    """
    pass_small_batches(docs.sparkSession)
    lang = F.col("lang").cast("string").alias("lang")
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).filter("trusted_id IS NOT NULL").distinct()
    is_trusted = F.col("doc_id") == F.col("trusted_id")
    listed = F.broadcast(ids) if ids.count() <= max_broadcast_ids else ids
    texts = docs.select("doc_id", "text").join(listed, is_trusted, "left_semi")
    model = docs.sparkSession.sparkContext.broadcast(train(texts))
    named = docs.select("doc_id", text_id(F.col("text")).alias("id")).join(ids, is_trusted, "left_semi")
    worded = word_perplexity(docs, named.select("id").distinct())
    spelled = docs.select("doc_id", lang, text_id(F.col("text")).alias("id"), perplexity(F.col("text"), model).alias("perplexity"))
    scores = materialize(spelled.join(worded, "id", "left").drop("id"), "perplexity")
    known = scores.join(ids, is_trusted, "left_semi")
    limit = [
        (tolerance * F.percentile_approx(name, F.lit(quantile), F.lit(10_000))).alias(out)
        for name, out in (("perplexity", "limit"), ("word_perplexity", "word_limit"))
    ]
    general = known.agg(*limit).select(F.lit(None).cast("string").alias("lang"), "limit", "word_limit")
    limits = known.filter("lang IS NOT NULL").groupBy("lang").agg(*limit).unionByName(general)
    return model, worded, materialize(limits, "limits"), scores


def within_limits(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of scored(lang, perplexity, word_perplexity, ...) within their language's limits.

    Texts without symbols have no perplexity and are left out. Without any
    trusted document there is no limit, and all other rows stay.
    """
    names = ("limit", "word_limit")
    general = limits.filter("lang IS NULL").select(*[F.col(n).alias(f"general_{n}") for n in names])
    own = limits.filter("lang IS NOT NULL").select(F.col("lang").alias("limit_lang"), *[F.col(n).alias(f"own_{n}") for n in names])
    # One row for each language, and one row.
    return (
        scored.join(F.broadcast(own), F.col("lang") == F.col("limit_lang"), "left")
        .join(F.broadcast(general))
        .withColumns({n: F.coalesce(f"own_{n}", f"general_{n}", F.lit(float("inf"))) for n in names})
        .filter((F.col("perplexity") <= F.col("limit")) & F.coalesce(F.col("word_perplexity") <= F.col("word_limit"), F.lit(True)))
        .drop("limit_lang", *[f"{kind}_{n}" for kind in ("own", "general") for n in names])
    )


def readable_scores(docs: DataFrame, trusted: DataFrame, **settings) -> DataFrame:
    """(doc_id, lang, perplexity, word_perplexity, limit, word_limit) of the documents that are kept."""
    *_, limits, scores = fit(docs, trusted, **settings)
    return within_limits(scores, limits)


def readable_documents(docs: DataFrame, trusted: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that are kept, with their columns as they are.

    Null and empty texts are not kept. Rows that repeat a doc_id are judged
    each by its own text.
    """
    model, worded, limits, _ = fit(docs, trusted, **settings)
    names = [F.col(f"`{n}`") for n in docs.columns]
    scored = docs.select(
        F.struct(*names).alias("row"),
        F.col("lang").cast("string").alias("lang"),
        text_id(F.col("text")).alias("id"),
        perplexity(F.col("text"), model).alias("perplexity"),
    )
    return within_limits(scored.join(worded, "id", "left"), limits).select("row.*")
