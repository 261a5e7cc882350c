"""Longest and trailing runs of a condition over ordered rows per key.

A window partitioned by the key would put a hot key's rows on one task.
Instead the rows are range-partitioned on (key, order...), which splits a
hot key across partitions, and each partition is scanned once in order
(an Arrow task) into one summary per key segment. Summaries are merged per
key in partition order with `aggregate`; a key has at most one segment per
partition, so the merge input stays small.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fightlake.functions import scans

cloudpickle.register_pickle_by_value(scans)

_SEGMENT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("prefix", T.LongType()),
        T.StructField("suffix", T.LongType()),
        T.StructField("best", T.LongType()),
    ]
)


def runs(df: DataFrame, key: str, order: list[str], flag: str, partitions: int | None = None) -> DataFrame:
    """Per key: rows, longest run of `flag` true, and the run ending at the last row.

    Rows are ordered by `order` within each key. Returns (key, n, best, suffix).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.select(F.col(key).alias("key"), *order, F.col(flag).cast("boolean").alias("flag"))
        .repartitionByRange(partitions, "key", *order)
        .sortWithinPartitions("key", *order)
        .select("key", "flag", F.spark_partition_id().alias("part"))
    )
    segments = ordered.mapInArrow(scans.segment_runs, _SEGMENT)
    merged = segments.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("part", "n", "prefix", "suffix", "best"))).alias("segs")
    )
    zero = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("prefix"),
        F.lit(0).cast("long").alias("suffix"),
        F.lit(0).cast("long").alias("best"),
    )

    def merge(acc, s):
        acc_full = acc["prefix"] == acc["n"]
        s_full = s["prefix"] == s["n"]
        return F.struct(
            (acc["n"] + s["n"]).alias("n"),
            F.when(acc_full, acc["n"] + s["prefix"]).otherwise(acc["prefix"]).alias("prefix"),
            F.when(s_full, acc["suffix"] + s["n"]).otherwise(s["suffix"]).alias("suffix"),
            F.greatest(acc["best"], s["best"], acc["suffix"] + s["prefix"]).alias("best"),
        )

    total = F.aggregate("segs", zero, merge)
    return merged.select(
        F.col("key").alias(key),
        total["n"].alias("n"),
        total["best"].alias("best"),
        total["suffix"].alias("suffix"),
    )
