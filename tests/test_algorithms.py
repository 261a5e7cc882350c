"""Graph components, ordered runs and approximations against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from fightlake import jobs
from fightlake.operators.graph import connected_components
from fightlake.operators.runs import runs
from fightlake.plans.archive import approx_distinct_fighters, approx_strike_quantiles, fighter_name
from fightlake.plans.wrangle import wrangle_fights
from fightlake.functions.values import parse_event_date
from fightlake.sources.tables import fight_stats_raw


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in comps.values() for v in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    vertices = [f"v{i:03d}" for i in range(120)]
    # A long chain, a hub, and random edges: long paths and a hot vertex.
    edges = [(vertices[i], vertices[i + 1]) for i in range(0, 40)]
    edges += [("v050", vertices[i]) for i in range(51, 80)]
    edges += [(rng.choice(vertices[80:]), rng.choice(vertices[80:])) for _ in range(25)]
    edges = [(a, b) for a, b in edges if a != b]
    want = union_find(vertices, edges)
    vdf = spark.createDataFrame([(v,) for v in vertices], "v string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r.v: (r.component, r.component_size) for r in connected_components(vdf, edf).collect()}
    assert got == want


def brute_runs(seq):
    best = run = 0
    for f in seq:
        run = run + 1 if f else 0
        best = max(best, run)
    return len(seq), best, run


def test_runs_match_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    # One key holds most rows, so range partitioning splits it across tasks.
    for key, n in [("hot", 3000), ("a", 7), ("b", 1), ("c", 40)]:
        for i in range(n):
            rows.append((key, i, rng.random() < 0.7))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int, won boolean")
    got = {r.k: (r.n, r.best, r.suffix) for r in runs(df, "k", ["t"], "won", partitions=8).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = [w for _, _, w in sorted(r for r in rows if r[0] == key)]
        want[key] = brute_runs(seq)
    assert got == want


def test_win_streaks_match_brute_force(spark, odd_dir):
    from fightlake.functions.text import UNICODE_WS
    from fightlake.plans.fights import win_streaks

    fights = jobs.scrape_fights(spark, odd_dir).cache()
    dated = {
        r.fight_link: r.d
        for r in fights.select("fight_link", F.col("date"), parse_event_date(F.col("date")).alias("d")).collect()
    }
    seqs = {}
    for r in fights.collect():
        d = dated[r.fight_link]
        if d is None:
            continue
        for i in (1, 2):
            name = getattr(r, f"name_{i}")
            name = None if name is None else name.strip(UNICODE_WS)
            if name:
                seqs.setdefault(name, []).append((d, r.fight_link, i, getattr(r, f"win_loss_{i}") == "W"))
    want = {n: brute_runs([w for *_, w in sorted(v)]) for n, v in seqs.items()}
    got = {r.name: (r.fights, r.longest_win_streak, r.current_streak) for r in win_streaks(fights).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark, sf_mid):
    cleaned = wrangle_fights(fight_stats_raw(spark, sf_mid))
    est = {r.year: r.fighters for r in approx_distinct_fighters(cleaned).collect()}
    names = cleaned.select(
        F.year("date").alias("year"), F.explode(F.array(fighter_name(F.col("name_1")), fighter_name(F.col("name_2")))).alias("n")
    )
    exact = {r.year: r.c for r in names.groupBy("year").agg(F.count_distinct("n").alias("c")).collect()}
    assert set(est) == set(exact)
    for y, e in exact.items():
        if e <= 100:
            assert est[y] == e
        else:
            assert abs(est[y] - e) <= 0.05 * e


def test_approx_profile_within_bounds(spark, sf_mid):
    from fightlake.operators.clean import nullify_tokens

    est = {r.column_name: (r.non_null, r.distinct_values) for r in jobs.approx_profile(spark, sf_mid).collect()}
    raw = nullify_tokens(fight_stats_raw(spark, sf_mid))
    exact = raw.agg(*[F.count(c).alias(f"n_{c}") for c in raw.columns], *[F.count_distinct(c).alias(f"d_{c}") for c in raw.columns]).collect()[0]
    for c in raw.columns:
        n, d = est[c]
        assert n == exact[f"n_{c}"]
        want = exact[f"d_{c}"]
        assert d == want if want <= 100 else abs(d - want) <= 0.05 * want


def test_quantile_ranks_within_bounds(spark, sf_mid):
    cleaned = wrangle_fights(fight_stats_raw(spark, sf_mid))
    got = {r.method: r for r in approx_strike_quantiles(cleaned).collect()}
    vals = (
        cleaned.filter(F.col("total_sig_strikes_1").isNotNull() & F.col("total_sig_strikes_2").isNotNull())
        .select(F.btrim("method", F.lit(" ")).alias("m"), F.col("method"), (F.col("total_sig_strikes_1") + F.col("total_sig_strikes_2")).alias("v"))
        .collect()
    )
    from fightlake.functions.text import UNICODE_WS

    groups = {}
    for r in vals:
        key = None if r.method is None else r.method.strip(UNICODE_WS)
        groups.setdefault(key, []).append(r.v)
    assert set(groups) == set(got)
    for m, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[m].rows == n
        for q, value in ((0.5, got[m].p50), (0.9, got[m].p90)):
            target = -(-q * n // 1)
            lo = vs.index(value) + 1
            hi = n - vs[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fighter_components_match_union_find_on_odd_rows(spark, odd_dir):
    from fightlake.functions.text import UNICODE_WS

    cleaned = jobs.wrangle_fights(spark, odd_dir).select("name_1", "name_2").collect()

    def name(v):
        s = None if v is None else v.strip(UNICODE_WS)
        return s or None

    pairs = [(name(r.name_1), name(r.name_2)) for r in cleaned]
    vertices = {v for p in pairs for v in p if v}
    edges = [(a, b) for a, b in pairs if a and b and a != b]
    want = union_find(sorted(vertices), edges)
    got = {r.name: (r.component, r.component_size) for r in jobs.fighter_components(spark, odd_dir).collect()}
    assert got == want


def test_the_centre_of_a_giant_component_is_split_over_tasks(spark):
    from fightlake.operators import graph

    rays = spark.range(1, 40_001).select(F.lit(0).cast("long").alias("b"), F.col("id").alias("a"))
    edges = rays.select(F.col("b").alias("u"), F.col("a").alias("v")).repartition(8)
    minimum = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    joined = graph._join_minimum(edges, minimum, "u", hot_edges=1000)
    tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 40_000 and max(t["count"] for t in tasks) < 10_000
    chain = spark.range(50_000, 50_050).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = graph.component_labels(rays.unionByName(chain), hot_edges=1000)
    sizes = {r.component: r["count"] for r in labels.groupBy("component").count().collect()}
    assert sizes == {0: 40_000, 50_000: 50}
