"""Mix sources to target weights with exact quotas of equal word blocks.

The documents of a source are laid end to end in a fixed pseudo-random order
and cut into blocks of about `block_words` words. A source's target is an
exact number of blocks. A splitting tree deals these quotas to the output
shards: each node hands a multivariate-hypergeometric share of its blocks to
its left half and the rest to its right half, so every shard is a fair draw
from the whole mix and the quotas still add up exactly. Shards then take
disjoint ranges of each source's permuted blocks and are shuffled locally.

All steps are determined by the rows, so a rerun gives the same mix.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fightlake.llm.arrays import pass_small_batches
from fightlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Multiplies block numbers to permute them; a prime, so no two blocks meet.
STRIDE = 2_654_435_761


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source_key, source_size, target).

    sizes(source_key, source_size). Sources take `weights` in turn, in the
    order of their keys, and divide `share` times all words by weight. No
    source gives more than `most` times its size; what it can't give is
    divided among the others by weight. There is one row per source.
    """
    every = Window.orderBy("source_key")
    by_limit = Window.orderBy("full_at", "source_key")
    total = Window.partitionBy(F.lit(0))
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_by_limit = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(every) - 1) % len(weights)) + 1),
    ).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    # Sources fill up in the order of `full_at`. Up to the first that does
    # not, each is full; the others share the rest at one level.
    filled = (
        ranked.withColumn("given", most * (F.sum("source_size").over(upto) - F.col("source_size")))
        .withColumn("open", F.sum("weight").over(total) - F.sum("weight").over(upto) + F.col("weight"))
        .withColumn("level", (share * F.sum("source_size").over(total) - F.col("given")) / F.col("open"))
        .withColumn("level", F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True).over(all_by_limit))
    )
    return filled.select(
        "source_key",
        "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size")))
        .cast("double")
        .alias("target"),
    )


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to shards of equal size: (shards, sources)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    # A draw takes fewer than 10**9 items, so many blocks are dealt in groups.
    group = int(quotas.sum()) // 10**9 + 1
    groups = quotas // group
    drawn = group * rng.multivariate_hypergeometric(groups, int(groups.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _deal(plan: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Ranges of block positions by shard: (source_key, shard, low, high).

    Two levels of the tree: one task deals the sources' quotas to groups of
    shards, then every group is dealt to its shards on its own.
    """

    def groups(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_key")
        quotas = rows["quota"].to_numpy(np.int64)
        shards = max(1, -(-int(quotas.sum()) // shard_blocks))
        parts = max(1, int(shards**0.5))
        dealt = split_quotas(quotas, parts, np.random.default_rng(seed))
        low = np.cumsum(dealt, axis=0) - dealt
        part, source = np.nonzero(dealt)
        return pd.DataFrame(
            {
                "source_key": rows["source_key"].to_numpy()[source],
                "part": part,
                "shards": -(-shards // parts),
                "low": low[part, source],
                "quota": dealt[part, source],
            }
        )

    def leaves(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_key")
        part, shards = int(rows["part"].iloc[0]), int(rows["shards"].iloc[0])
        dealt = split_quotas(rows["quota"].to_numpy(np.int64), shards, np.random.default_rng([seed, part]))
        low = np.cumsum(dealt, axis=0) - dealt + rows["low"].to_numpy()
        shard, source = np.nonzero(dealt)
        return pd.DataFrame(
            {
                "source_key": rows["source_key"].to_numpy()[source],
                "shard": part * shards + shard,
                "low": low[shard, source],
                "high": low[shard, source] + dealt[shard, source],
            }
        )

    return (
        plan.select("source_key", "quota", F.lit(0).alias("root"))
        .groupBy("root")
        .applyInPandas(groups, "source_key string, part long, shards long, low long, quota long")
        .groupBy("part")
        .applyInPandas(leaves, "source_key string, shard long, low long, high long")
    )


def _source_key(source: Column) -> Column:
    """The source as a key that is never null and orders null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _row_key() -> Column:
    """The doc_id, or for rows without one a key made from their content."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.col("source").cast("string")))


def _scaled(number: str, times: str, over: str, less: int = 0) -> str:
    """SQL for (number * times - less) div over, where the product may exceed 64 bits."""
    return f"(cast({number} as decimal(38, 0)) * {times} - {less}) div {over}"


def mix_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 512,
    shard_blocks: int = 8192,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Which words of which document go to which shard.

    Returns (sizes, pieces): sizes(doc_id, row_key, size, source_size, target)
    has a row per document; pieces(row_key, shard, position, copy, first_word,
    n_words, size) has the stretches of words taken, where `copy` numbers
    repeats. The key is the doc_id; rows without one have a key of their content.

    Null texts have no words and are never taken. A null source is a source
    of its own. Documents that repeat a doc_id are each counted, but should
    be made unique before their texts are looked up.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _row_key().alias("row_key"),
        _source_key(F.col("source")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("mixed", F.xxhash64(F.lit(seed), "row_key", "size"))
    # Range partitions keep their number with each row, so that running sums
    # need only the totals of the partitions before.
    rows = materialize(
        sized.repartitionByRange("source_key", "mixed", "row_key").withColumn("range", F.spark_partition_id()), "mix-sizes"
    )
    before = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.select("source_key", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    plan = materialize(
        source_targets(sizes, weights, share, most)
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)))
        .withColumn(
            "quota",
            F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
            .otherwise(0)
            .cast("long"),
        )
        .withColumn("width", F.expr(f"greatest(1L, quota * {shard_blocks} div greatest(1L, sum(quota) over ()))")),
        "mix-plan",
    )
    within = Window.partitionBy("source_key", "range").orderBy("mixed", "row_key")
    placed = (
        rows.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(ranges, ["source_key", "range"])
        .join(plan, "source_key")
        .withColumn("start", F.col("base") + F.col("upto") - F.col("size"))
    )
    # Block i holds the source's words from i * source_size div blocks on.
    first = F.expr(_scaled("start + 1", "blocks", "source_size", less=1))
    last = F.expr(_scaled("start + size", "blocks", "source_size", less=1))
    pieces = (
        placed.filter("size > 0 AND quota > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("copy", F.explode(F.expr("sequence(0L, (quota - 1) div blocks)")))
        .withColumn("position", F.expr(f"copy * blocks + cast((cast(block as decimal(38, 0)) * ({STRIDE}L % blocks) + copy) % blocks as long)"))
        .filter("position < quota")
        .withColumn("low_word", F.expr(f"greatest(start, {_scaled('block', 'source_size', 'blocks')})"))
        .withColumn("high_word", F.expr(f"least(start + size, {_scaled('block + 1', 'source_size', 'blocks')})"))
        .filter("high_word > low_word")
    )
    # A shard's range of positions is looked up by the stretches it touches.
    shards = (
        _deal(plan.filter("quota > 0"), shard_blocks, seed)
        .join(plan.select("source_key", "width"), "source_key")
        .withColumn("stretch", F.explode(F.expr("sequence(low div width, (high - 1) div width)")))
        .select("source_key", "stretch", "shard", "low", "high")
    )
    found = (
        pieces.withColumn("stretch", F.expr("position div width"))
        .join(shards, ["source_key", "stretch"])
        .filter("position >= low AND position < high")
        .select(
            "row_key",
            "shard",
            "position",
            "copy",
            (F.col("low_word") - F.col("start")).alias("first_word"),
            (F.col("high_word") - F.col("low_word")).alias("n_words"),
            "size",
        )
    )
    return placed.select("doc_id", "row_key", "size", "source_size", "target"), found


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) of every document.

    `taken` counts the words the mix takes from the document, repeats
    included; it is 0 for a document that the mix leaves out.
    """
    sizes, pieces = mix_plan(docs, **settings)
    taken = pieces.groupBy("row_key").agg(
        F.sum("n_words").alias("taken"), (F.max("copy") + 1).cast("long").alias("copies"), F.min("shard").alias("first_shard")
    )
    return sizes.join(taken, "row_key", "left").drop("row_key").fillna(0, ["taken", "copies"])


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as rows of `docs`, shard by shard, each shard shuffled.

    A document comes once for each stretch of it that a shard takes: whole
    where all its words fall to one shard, else cut between words. `n_chars`
    is updated if there is such a column; all other columns are kept. Rows
    without an id go by a key made from their content. Of rows that share an id
    or such a key, each gives the stretches.
    """
    pass_small_batches(docs.sparkSession)
    _, pieces = mix_plan(docs, **settings)
    # Neighbouring blocks that fall to the same shard and copy stay together.
    place = Window.partitionBy("row_key", "copy", "shard").orderBy("first_word")
    runs = (
        pieces.withColumn("gap", F.coalesce(F.col("first_word") - F.lag(F.col("first_word") + F.col("n_words")).over(place), F.lit(0)))
        .withColumn("run", F.sum(F.signum("gap")).over(place))
        .groupBy("row_key", "copy", "shard", "run", "size")
        .agg(F.min("first_word").alias("first"), F.sum("n_words").alias("words"), F.min("position").alias("position"))
        .select(
            "row_key",
            F.struct("shard", F.xxhash64("shard", "position", "row_key").alias("order"), "first", "words", "size").alias("piece"),
        )
    )
    names = docs.columns
    columns = [F.col(f"row.`{n}`").alias(n) for n in names]
    packed = docs.select(_row_key().alias("row_key"), F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"))
    joined = packed.join(runs, "row_key")
    whole = F.col("piece.words") == F.col("piece.size")
    cut = cut_words(F.when(~whole, F.col("row.text")), F.col("piece.first"), F.col("piece.words"))
    cut = F.when(whole, F.col("row.text")).otherwise(cut)
    out = joined.select("piece", F.struct(*[cut.alias(n) if n == "text" else c for n, c in zip(names, columns)]).alias("row"))
    mixed = out.repartition("piece.shard").sortWithinPartitions("piece.shard", "piece.order").select("row.*")
    if "n_chars" in names:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*[F.col(f"`{n}`") for n in names])


def cut_words(text: Column, first: Column, words: Column) -> Column:
    """The text from its word number `first` on, `words` words long; null if null.

    White space between the words is kept; that before the first and after
    the last word of the document stays with them.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for text, start, n in zip(texts.to_pylist(), firsts.to_pylist(), counts.to_pylist()):
            if text is None:
                out.append(None)
                continue
            starts = [m.start() for m in re.finditer(WORD, text)]
            low = starts[start] if start else 0
            out.append(text[low : starts[start + n]] if start + n < len(starts) else text[low:])
        return pa.array(out, pa.string())

    return cut(text, first, words)
