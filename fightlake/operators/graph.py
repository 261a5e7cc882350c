"""Connected components of an undirected graph with DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest vertex in O(log^2 n) rounds. Each round is a few
aggregates and joins on the vertex id; the edge table is written under the
checkpoint folder after every round, so lineage stays short and a lost
executor costs one round at most. The vertex that a giant component gathers
around holds most edges of a round: its smallest neighbour is found by an
aggregate that reduces early and is then sent to all tasks, so that the edges
of such a vertex stay spread. Vertex ids can be of any ordered type;
strings are ordered by their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.session import materialize


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with lo < hi, without repeats."""
    return (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .filter(F.col("lo") < F.col("hi"))
        .distinct()
    )


def _join_minimum(edges: DataFrame, minimum: DataFrame, vertex: str, hot_edges: int) -> DataFrame:
    """Add to each edge the smallest neighbour of its vertex, from minimum(vertex, m, n).

    Vertices with over `hot_edges` edges are few, at most one per so many edges,
    so they are broadcast; all others are joined by shuffling.
    """
    minimum = materialize(minimum, "smallest-neighbours")
    hot = F.broadcast(minimum.filter(F.col("n") > hot_edges).drop("n"))
    if hot.isEmpty():
        return edges.join(minimum.drop("n"), vertex)
    others = edges.join(hot, vertex, "left_anti").join(minimum.filter(F.col("n") <= hot_edges).drop("n"), vertex)
    return edges.join(hot, vertex).unionByName(others)


def _large_star(e: DataFrame, hot_edges: int) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv"), F.count(F.lit(1)).alias("n")).select("u", F.least("u", "mv").alias("m"), "n")
    out = _join_minimum(both.filter(F.col("v") > F.col("u")), m, "u", hot_edges).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _oriented(out)


def _small_star(e: DataFrame, hot_edges: int) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    to_min = _join_minimum(e, m, "hi", hot_edges).select(F.col("lo").alias("a"), F.col("m").alias("b"))
    center = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _oriented(to_min.unionByName(center))


def _is_star_forest(e: DataFrame) -> bool:
    """True when no edge target is itself the source of an edge."""
    centers = e.select(F.col("lo").alias("v"))
    leaves = e.select(F.col("hi").alias("v"))
    return centers.join(leaves, "v", "left_semi").limit(1).count() == 0


def component_labels(edges: DataFrame, hot_edges: int = 1_000_000) -> DataFrame:
    """Label linked vertices with the smallest vertex of their component.

    edges(a, b), of any type that can be ordered. Returns (v, component) for
    every linked vertex that is not itself the smallest of its component.
    """
    e = materialize(_oriented(edges), "components")
    while not _is_star_forest(e):
        e = materialize(_large_star(e, hot_edges), "components")
        e = materialize(_small_star(e, hot_edges), "components")
    return e.select(F.col("hi").alias("v"), F.col("lo").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    vertices(v), edges(a, b). Returns (v, component, component_size).
    """
    labels = vertices.select("v").distinct().join(component_labels(edges), "v", "left").select(
        "v", F.coalesce(F.col("component"), F.col("v")).alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("v", "component", "component_size")
