"""What the rows before and after hold, without one window per key.

Rows are stored sorted by key and order, in ranges of about equal size.
Windows then run per key and range, so that a key with a large share of all
rows is dealt to many tasks. What has to cross from one range to the next
comes from a summary with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fightlake.session import materialize

RANGE = "range_number"


def store_in_order(df: DataFrame, key: str, order: list[str], name: str, ranges: int | None = None) -> DataFrame:
    """Store rows in ranges of (key, order), numbered in that order.

    `key` and `order` together must tell rows apart, and `key` is never null.
    A subset of the stored rows can be passed to `with_context` as well.
    """
    columns = [key, *order]
    dealt = df.repartitionByRange(ranges, *columns) if ranges else df.repartitionByRange(*columns)
    return materialize(dealt.withColumn(RANGE, F.spark_partition_id()), name)


def _borders(stored: DataFrame, key: str, order: list[str], before: list[str], after: list[str], totals: list[str]) -> DataFrame:
    """For each range, the last row before it, the first one after it and the totals of the last key before it."""
    place = F.struct(key, *order)
    ends = stored.groupBy(RANGE).agg(
        F.max_by(F.struct(key, *before), place).alias("last"), F.min_by(F.struct(key, *after), place).alias("first")
    )
    per_key = stored.groupBy(RANGE, key).agg(F.count(F.lit(1)).alias("rows_of_key"), *[F.sum(c).alias(c) for c in totals])
    sums = per_key.groupBy(RANGE).agg(F.max_by(F.struct(key, *totals), F.col(key)).alias("sums"))
    in_order = Window.orderBy(RANGE)
    # A key that ends several ranges in a row adds up over them.
    same_key = Window.partitionBy(f"sums.{key}").orderBy(RANGE)
    summed = sums.select(
        RANGE, F.struct(F.col(f"sums.{key}"), *[F.sum(f"sums.{c}").over(same_key).alias(c) for c in totals]).alias("sums")
    )
    return ends.join(summed, RANGE).select(
        RANGE,
        F.lag("last").over(in_order).alias("last_before"),
        F.lead("first").over(in_order).alias("first_after"),
        F.lag("sums").over(in_order).alias("sums_before"),
    )


def with_context(
    stored: DataFrame, key: str, order: list[str], before: list[str] = (), after: list[str] = (), totals: list[str] = ()
) -> DataFrame:
    """Add to each row of `store_in_order` what its neighbours of the same key hold.

    `before` and `after` name columns of the previous and the next row; they
    come as structs of these names, NULL where there is no such row. `totals`
    names numbers to sum over all earlier rows; the sums are called
    earlier_<name> and are 0 for the first row.
    """
    rows = Window.partitionBy(RANGE, key).orderBy(*order)
    earlier = rows.rowsBetween(Window.unboundedPreceding, -1)
    joined = stored.withColumns(
        {"before": F.lag(F.struct(F.lit(True).alias("known"), *before)).over(rows)}
        | {"after": F.lead(F.struct(F.lit(True).alias("known"), *after)).over(rows)}
        | {f"earlier_{c}": F.sum(c).over(earlier) for c in totals}
        # One row per range.
    ).join(F.broadcast(_borders(stored, key, order, list(before), list(after), list(totals))), RANGE)

    def across(border: str, columns) -> F.Column:
        value = F.struct(F.lit(True).alias("known"), *[F.col(f"{border}.{c}").alias(c) for c in columns])
        return F.when(F.col(f"{border}.{key}") == F.col(key), value)

    carried = F.col(f"sums_before.{key}") == F.col(key)
    out = joined.withColumns(
        {"before": F.coalesce("before", across("last_before", before)), "after": F.coalesce("after", across("first_after", after))}
        | {
            f"earlier_{c}": F.coalesce(f"earlier_{c}", F.lit(0)) + F.coalesce(F.when(carried, F.col(f"sums_before.{c}")), F.lit(0))
            for c in totals
        }
    )
    unused = [name for name, columns in (("before", before), ("after", after)) if not columns]
    return out.drop("last_before", "first_after", "sums_before", *unused)
