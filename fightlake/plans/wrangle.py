"""The cleaning job: exported fight lines in, typed and deduplicated rows out.

Order matters and is fixed: missing tokens, referee fill, typed counts,
dates, derived features, then exact duplicate removal. Rows that differed
only by a blank versus 'Unknown' referee or a blank versus '0' count become
equal after filling and collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fightlake.functions import sqlrules as Q
from fightlake.functions.text import NA_TOKENS, nullify
from fightlake.functions.values import clock_seconds, parse_event_date
from fightlake.operators.clean import (
    drop_duplicate_rows,
    fill_counts,
    fill_text,
    normalize_names,
    nullify_tokens,
    profile,
    require_columns,
)
from fightlake.sources.csv import read_csv_text, write_csv
from fightlake.sources.tables import EXPORT_COLUMNS

COUNT_COLUMNS = [
    "round",
    "kd_1",
    "kd_2",
    "sig_head_1",
    "sig_body_1",
    "sig_leg_1",
    "sig_head_2",
    "sig_body_2",
    "sig_leg_2",
]

FEATURES = {
    "total_sig_strikes_1": ["sig_head_1", "sig_body_1", "sig_leg_1"],
    "total_sig_strikes_2": ["sig_head_2", "sig_body_2", "sig_leg_2"],
    "ctrl_1_seconds": ["ctrl_1"],
    "ctrl_2_seconds": ["ctrl_2"],
}

WRANGLED_TYPES = {c: "bigint" for c in COUNT_COLUMNS} | {f: "bigint" for f in FEATURES} | {"date": "timestamp_ntz"}


def clean_lines(df: DataFrame, missing: str = "error") -> DataFrame:
    """Steps (1) to (5) of the cleaning job, row by row, without deduplication.

    missing="error" fails naming every absent input column; "skip" leaves
    out the features whose inputs are absent, never inventing columns.
    """
    df = normalize_names(df)
    if missing == "error":
        require_columns(df, EXPORT_COLUMNS)
    elif missing != "skip":
        raise ValueError("missing must be 'error' or 'skip'")
    df = nullify_tokens(df)
    if "referee" in df.columns:
        df = fill_text(df, {"referee": "Unknown"})
    # Counts and dates that are typed already, as in the job's own output, stay
    # as they are: their NULLs stand for text that could not be read.
    as_text = {name for name, kind in df.dtypes if kind == "string"}
    df = fill_counts(df, [c for c in COUNT_COLUMNS if c in as_text])
    if "date" in as_text:
        df = df.withColumn("date", parse_event_date(F.col("date")))
    features = {}
    for name, inputs in FEATURES.items():
        if not all(c in df.columns for c in inputs):
            continue
        if name.startswith("total"):
            a, b, c = (F.col(x) for x in inputs)
            features[name] = F.try_add(F.try_add(a, b), c).cast("bigint")
        else:
            features[name] = clock_seconds(F.col(inputs[0]))
    return df.withColumns(features) if features else df


def wrangle_fights(df: DataFrame, missing: str = "error") -> DataFrame:
    """The whole cleaning job over fight lines, ending with duplicate removal."""
    return drop_duplicate_rows(clean_lines(df, missing))


def wrangle_event_links(df: DataFrame) -> DataFrame:
    """Event links as the cleaning job passes them on: unchanged, repeats kept.

    Rows whose link is NULL, empty or a missing-value token are dropped, as
    a blank line of a one-column CSV is skipped on reading.
    """
    return df.filter(nullify(F.col("event_link"), NA_TOKENS).isNotNull()).select("event_link")


def run_wrangle_job(
    spark: SparkSession, fights_csv: str, links_csv: str, out_dir: str
) -> dict[str, DataFrame]:
    """Read both exports as text, profile them, clean, and write the results.

    Writes `wrangled_fight_details` (dates as yyyy-MM-dd) and
    `wrangled_event_links` as CSV folders under `out_dir`, and returns the
    profile and cleaned tables.
    """
    fights = read_csv_text(spark, fights_csv)
    links = read_csv_text(spark, links_csv)
    prof = profile(fights, "fight_stats_raw").unionByName(profile(links, "event_link_rows"))
    cleaned = wrangle_fights(fights)
    base = out_dir.rstrip("/")
    write_csv(cleaned, f"{base}/wrangled_fight_details", date_format="yyyy-MM-dd")
    write_csv(wrangle_event_links(links), f"{base}/wrangled_event_links")
    return {"profile": prof, "fights": cleaned}


def read_wrangled_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a cleaned-fights CSV folder back with the cleaned types, by name."""
    text = read_csv_text(spark, path, columns)
    out = []
    for c in columns:
        t = WRANGLED_TYPES.get(c)
        if t == "timestamp_ntz":
            out.append(F.to_timestamp_ntz(F.col(c), F.lit("yyyy-MM-dd")).alias(c))
        elif t:
            out.append(F.col(c).try_cast(t).alias(c))
        else:
            out.append(F.col(c))
    return text.select(*out)


# -- reference SQL (DuckDB, over views fight_stats_raw and event_link_rows) ---



def _wrangle_sql() -> str:
    cols = []
    for c in EXPORT_COLUMNS:
        v = Q.nullify(c)
        if c == "date":
            cols.append(f"{Q.event_date(v)} AS date")
        elif c == "referee":
            cols.append(f"coalesce({v}, 'Unknown') AS referee")
        elif c in COUNT_COLUMNS:
            cols.append(f"{Q.fill_count(v)} AS {c}")
        else:
            cols.append(f"{v} AS {c}")
    return (
        "SELECT DISTINCT *, sig_head_1 + sig_body_1 + sig_leg_1 AS total_sig_strikes_1, "
        "sig_head_2 + sig_body_2 + sig_leg_2 AS total_sig_strikes_2, "
        f"{Q.clock_seconds('ctrl_1')} AS ctrl_1_seconds, {Q.clock_seconds('ctrl_2')} AS ctrl_2_seconds "
        f"FROM (SELECT {', '.join(cols)} FROM fight_stats_raw)"
    )


WRANGLE_FIGHTS_SQL = _wrangle_sql()

WRANGLE_EVENT_LINKS_SQL = f"SELECT event_link FROM event_link_rows WHERE {Q.nullify('event_link')} IS NOT NULL"

# The cleaned fights after a CSV round trip: empty text values read back NULL.
WRANGLE_FIGHTS_CSV_SQL = (
    "SELECT "
    + ", ".join(f"NULLIF({c}, '') AS {c}" if c not in WRANGLED_TYPES else c for c in EXPORT_COLUMNS + list(FEATURES))
    + f" FROM ({WRANGLE_FIGHTS_SQL})"
)


def run_end_to_end_job(crawl_pages: DataFrame, out_dir: str) -> DataFrame:
    """Crawl, write the raw CSV outputs, then clean the scraped rows and write them.

    The hand-off keeps CSV semantics: the cleaning reads the raw fight rows
    back from their CSV folder, so empty text becomes NULL before filling.
    Returns the cleaned rows.
    """
    from fightlake.plans.crawl import run_scrape_job
    from fightlake.sources.tables import SCRAPED_COLUMNS

    spark = crawl_pages.sparkSession
    base = out_dir.rstrip("/")
    run_scrape_job(crawl_pages, f"{base}/raw")
    raw = read_csv_text(spark, f"{base}/raw/fight_details", SCRAPED_COLUMNS)
    cleaned = wrangle_fights(raw, missing="skip")
    write_csv(cleaned, f"{base}/wrangled_fight_details", date_format="yyyy-MM-dd")
    return cleaned
