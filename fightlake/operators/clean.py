"""Column-wise cleaning operators of the wrangling job.

All are projections or single-pass aggregates over native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fightlake.functions import sqlrules as Q
from fightlake.functions.text import (
    NA_TOKENS,
    fill_count,
    is_integer_text,
    is_number_text,
    nullify,
    parse_count,
    strip_ascii,
    strip_unicode,
)
from fightlake.functions.values import parse_event_date
from fightlake.sources.tables import EXPORT_COLUMNS


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and turn spaces into '_' in every column name.

    Raises if two names become equal.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    clashes = []
    for old, new in zip(df.columns, names):
        if new in seen:
            clashes.append(f"{seen[new]!r} and {old!r} -> {new!r}")
        seen.setdefault(new, old)
    if clashes:
        raise ValueError("column names collide after normalizing: " + "; ".join(clashes))
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Raise naming every column of `columns` that `df` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError("missing input columns: " + ", ".join(missing))


def nullify_tokens(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Empty text and the missing-value tokens become NULL in every text column."""
    cols = set(_string_columns(df))
    return df.select(*[nullify(F.col(c), tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text value."""
    cols = set(_string_columns(df))
    return df.select(*[strip_unicode(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Per column, the type a CSV reader would infer, in one pass.

    'double' when every value is NULL; 'bigint' when none is NULL and all
    are integers; 'double' when all present values are numbers; else
    'string'. Expects missing tokens already turned into NULL.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(c).cast("string")
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(col.isNotNull() & ~is_integer_text(col)).alias(f"ni{i}"),
            F.count_if(col.isNotNull() & ~is_number_text(col)).alias(f"nn{i}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        n, ni, nn, total = F.col(f"n{i}"), F.col(f"ni{i}"), F.col(f"nn{i}"), F.col("rows")
        inferred = (
            F.when(n == 0, "double")
            .when((n == total) & (ni == 0), "bigint")
            .when(nn == 0, "double")
            .otherwise("string")
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                inferred.alias("inferred_type"),
                n.cast("bigint").alias("non_null"),
                total.cast("bigint").alias("rows"),
            )
        )
    return stats.select(F.inline(F.array(*rows))).select(
        "column_name",
        "position",
        "inferred_type",
        "non_null",
        (F.col("inferred_type") != "string").alias("numeric"),
        "rows",
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and each column's inferred type and non-missing count."""
    return infer_types(nullify_tokens(df)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("inferred_type").alias("dtype"),
        "non_null",
        "rows",
    )


def apply_types(df: DataFrame) -> DataFrame:
    """Declared types: date as timestamp_ntz, round as bigint, the rest text."""
    out = []
    for c in df.columns:
        if c == "date":
            out.append(parse_event_date(F.col(c)).alias(c))
        elif c == "round":
            out.append(parse_count(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_text(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace NULL by a fixed text in the named columns."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(mapping[c])).alias(c) if c in mapping else F.col(c) for c in df.columns]
    )


def fill_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count columns as bigint: NULL becomes 0, unparseable text NULL."""
    cols = set(columns)
    return df.select(*[fill_count(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another in every column, NULL equal to NULL.

    Planned as a hash aggregate on all columns with map-side partial
    aggregation, so even a huge group of identical rows is reduced before
    the shuffle.
    """
    return df.dropDuplicates()


# -- reference SQL (DuckDB, over a view named fight_stats_raw) ----------------


NULLIFY_TOKENS_SQL = "SELECT " + ", ".join(f"{Q.nullify(c)} AS {c}" for c in EXPORT_COLUMNS) + " FROM fight_stats_raw"

STRIP_TEXT_SQL = "SELECT " + ", ".join(f"{Q.strip_u(c)} AS {c}" for c in EXPORT_COLUMNS) + " FROM fight_stats_raw"


def _apply_types_column(c: str) -> str:
    v = Q.nullify(c)
    if c == "date":
        return f"{Q.event_date(v)} AS date"
    if c == "round":
        return f"{Q.parse_count(v)} AS round"
    return f"{v} AS {c}"


APPLY_TYPES_SQL = "SELECT " + ", ".join(_apply_types_column(c) for c in EXPORT_COLUMNS) + " FROM fight_stats_raw"


def _infer_sql(table: str, columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns):
        v = Q.nullify(c)
        s = Q.strip_a("v")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
            f"CASE WHEN count(v) = 0 THEN 'double' "
            f"WHEN count(v) = count(*) AND count_if(NOT regexp_full_match({s}, '[+-]?[0-9]+')) = 0 THEN 'bigint' "
            rf"WHEN count_if(v IS NOT NULL AND NOT regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 "
            f"THEN 'double' ELSE 'string' END AS dtype, count(v) AS non_null, count(*) AS rows "
            f"FROM (SELECT {v} AS v FROM {table})"
        )
    return " UNION ALL ".join(parts)


INFER_TYPES_SQL = (
    "SELECT column_name, dtype AS inferred_type, non_null, dtype <> 'string' AS numeric FROM ("
    + _infer_sql("fight_stats_raw", EXPORT_COLUMNS)
    + ")"
)

PROFILE_RAW_SQL = _infer_sql("fight_stats_raw", EXPORT_COLUMNS) + " UNION ALL " + _infer_sql("event_link_rows", ["event_link"])

# A CSV round trip keeps every value except empty text, which reads back NULL.
NULLIFY_EMPTY_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in EXPORT_COLUMNS) + " FROM fight_stats_raw"


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns (integral and fractional)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace NULL and NaN by `value` in every numeric column."""
    cols = numeric_columns(df)
    return df.fillna(value, subset=cols) if cols else df


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns to double where the text is a number, else NULL."""
    cols = set(columns)
    return df.select(
        *[
            F.when(is_number_text(F.col(c)), strip_ascii(F.col(c)).try_cast("double")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def widen_types(df: DataFrame, types: dict[str, str]) -> dict[str, str]:
    """`types` with 'double' for bigint columns that hold a number beyond 64 bits."""
    whole = [c for c in df.columns if types[c] == "bigint"]
    if not whole:
        return types
    beyond = df.agg(*[F.bool_or(F.col(c).isNotNull() & strip_ascii(F.col(c)).try_cast("bigint").isNull()).alias(c) for c in whole]).first()
    return types | {c: "double" for c in whole if beyond[c]}


def apply_inferred_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Numeric columns as their inferred type with gaps filled by 0, the rest as text.

    `types` maps column names to types as `infer_types` gives them. For columns
    with whole numbers beyond 64 bits, pass them through `widen_types` first.
    """
    typed = [F.col(c) if types[c] == "string" else strip_ascii(F.col(c)).try_cast(types[c]).alias(c) for c in df.columns]
    return fill_numeric(df.select(*typed))


def numeric_summary(typed: DataFrame, inferred: DataFrame) -> DataFrame:
    """Per column: gaps filled, stray text dropped, and the range of its numbers.

    `typed` comes from `apply_inferred_types`, `inferred` from `infer_types`
    over the same rows. In text columns every value that is no number is
    dropped from the summary.
    """
    text = [c for c in typed.columns if c not in numeric_columns(typed)]
    numbers = coerce_numeric(typed, text)
    found = numbers.agg(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(c).alias("numbers"),
                    F.min(F.col(c).cast("double")).alias("minimum"),
                    F.max(F.col(c).cast("double")).alias("maximum"),
                    F.avg(F.col(c).cast("double")).alias("mean"),
                )
                for c in typed.columns
            ]
        ).alias("found")
    ).select(F.inline("found"))
    return inferred.join(found, "column_name").select(
        "column_name",
        "inferred_type",
        F.when(F.col("numeric"), F.col("rows") - F.col("non_null")).otherwise(F.lit(0)).cast("bigint").alias("filled"),
        F.when(F.col("numeric"), F.lit(0)).otherwise(F.col("non_null") - F.col("numbers")).cast("bigint").alias("coerced"),
        "numbers",
        "minimum",
        "maximum",
        "mean",
    )


def total_sig_strikes(df: DataFrame) -> DataFrame:
    """Significant strikes landed per fighter: head + body + leg, NULL if a part is NULL."""
    return df.withColumns(
        {
            f"total_sig_strikes_{i}": F.try_add(F.try_add(F.col(f"sig_head_{i}"), F.col(f"sig_body_{i}")), F.col(f"sig_leg_{i}")).cast("bigint")
            for i in (1, 2)
        }
    )
