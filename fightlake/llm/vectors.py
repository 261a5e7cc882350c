"""Near-duplicate vectors by an exact range join in metric space.

Vectors are scaled to length 1, where a cosine of at least c means a distance
of at most r = sqrt(2 - 2c). Pivots, a few vectors of each label, split a
label into cells: a vector is at home with its nearest pivot. A vector that
links into another cell lies within r of some vector there, so by the
triangle inequality within r of the border between the two cells. Vectors
that close to a border are copied to the cell behind it, and all cells are
joined on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fightlake.llm.arrays import join_trees
from fightlake.operators.graph import component_labels
from fightlake.session import materialize

# Room for rounding in distances; only the cosine decides on a link.
SLACK = 1e-6


def _units(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vectors can be compared, and their vectors at length 1."""
    rows, units = [], []
    for row, vector in enumerate(vectors.to_pylist()):
        if not vector or None in vector:
            continue
        values = np.array(vector, np.float64)
        largest = np.abs(values).max()
        if np.isfinite(largest) and largest > 0:
            values = values / largest
            rows.append(row)
            units.append(values / np.sqrt(values @ values))
    return np.array(rows, np.int64), units


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, size, unit): comparable vectors of a label at length 1."""

    def run(batches):
        for batch in batches:
            rows, units = _units(batch.column("embedding"))
            kept = batch.select(["vec_id", "label"]).take(pa.array(rows))
            sizes = pa.array([len(u) for u in units], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, sizes, pa.array(units, pa.list_(pa.float64()))], ["vec_id", "label", "size", "unit"]
            )

    return vectors.filter("label IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding"
    ).mapInArrow(run, "vec_id long, label string, size int, unit array<double>")


def _pivots(units: DataFrame, per_pivot: int, most: int) -> dict[tuple[str, int], np.ndarray]:
    """One vector in `per_pivot`, about `most` at most, by label and dimension."""
    one_in = max(per_pivot, units.count() // most)
    found: dict[tuple[str, int], list] = {}
    for row in units.filter(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0).collect():
        found.setdefault((row.label, row.size), []).append(row.unit)
    return {key: np.array(rows) for key, rows in found.items()}


def _cells(units: DataFrame, radius: float, per_pivot: int, most_pivots: int) -> DataFrame:
    """Adds `cell` and `home`: a row for each cell that a vector is compared in."""
    pivots = units.sparkSession.sparkContext.broadcast(_pivots(units, per_pivot, most_pivots))

    def run(batches):
        for batch in batches:
            rows, cells, homes = [], [], []
            labels, sizes = batch.column("label").to_pylist(), batch.column("size").to_pylist()
            for row, (label, size, unit) in enumerate(zip(labels, sizes, batch.column("unit").to_numpy(zero_copy_only=False))):
                points = pivots.value.get((label, size))
                if points is None:
                    near, home = np.array([0]), 0
                else:
                    cosines = points @ unit
                    home = int(cosines.argmax())
                    # The border between two pivots' cells is a plane; this
                    # compares the vector's distance to it with the radius.
                    apart = np.sqrt(((points - points[home]) ** 2).sum(axis=1))
                    near = np.flatnonzero(cosines[home] - cosines <= radius * apart + SLACK)
                rows.append(np.full(len(near), row))
                cells.append(near)
                homes.append(near == home)
            if rows:
                cell, home = pa.array(np.concatenate(cells).astype(np.int32)), pa.array(np.concatenate(homes))
                taken = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*taken.columns, cell, home], [*taken.schema.names, "cell", "home"])

    return units.mapInArrow(run, "vec_id long, label string, size int, unit array<double>, cell int, home boolean")


def _compare(least: float):
    """Links between a cell's own vectors (side 0) and all its vectors (side 1)."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        own = table.column("side").to_numpy() == 0
        size = table.column("size")[0].as_py()
        matrix = table.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, size)
        every, place = np.unique(ids, return_inverse=True)
        mine, others = matrix[own], matrix[~own]
        at, to = place[own], place[~own]
        root = np.arange(len(every))
        links = np.zeros(len(at), np.int64)
        for low in range(0, len(at), 1024):
            close = mine[low : low + 1024] @ others.T >= least
            close &= at[low : low + 1024, None] != to[None, :]
            links[low : low + 1024] = close.sum(axis=1)
            a, b = np.nonzero(close)
            root = join_trees(root, at[low + a], to[b])
        joined = np.flatnonzero(root != np.arange(len(every)))
        return pa.table(
            {
                "vec_id": np.concatenate([every[at], every[joined]]),
                "n_links": np.concatenate([links, np.zeros(len(joined), np.int64)]),
                "linked": pa.array(
                    np.concatenate([np.zeros(len(at), np.int64), every[root[joined]]]),
                    mask=np.concatenate([np.ones(len(at), bool), np.zeros(len(joined), bool)]),
                ),
            }
        )

    return run


def near_vectors(
    vectors: DataFrame, least: float = 0.98, per_pivot: int = 1024, most_pivots: int = 1024, cell_rows: int = 8192
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Two vectors are linked if their labels are equal and their cosine is at
    least `least`. `component_id` is the smallest vec_id reachable over
    links, `kept` whether that is the vector itself. Vectors without a label,
    and null, empty or zero ones or with null or non-finite components, link
    with nothing; neither do vectors of different lengths. Rows that share a
    vec_id never link with each other and get the same result.

    A cell of more than `cell_rows` vectors is compared in square tiles, so a
    large group of copies is spread over many tasks. Each tile returns counts
    and the few links that hold its groups together, not its pairs.
    """
    units = materialize(unit_vectors(vectors), "unit-vectors")
    cells = materialize(_cells(units, float(np.sqrt(2 - 2 * least)), per_pivot, most_pivots), "vector-cells")
    place = ["label", "size", "cell"]
    tiles = cells.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("tiles"))
    tiled = cells.join(F.broadcast(tiles.filter("tiles > 1")), place, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tile, every = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"), F.explode(F.expr("sequence(0, tiles - 1)"))
    own = tiled.filter("home").select("*", F.lit(0).alias("side"), tile.alias("row"), every.alias("col"))
    others = tiled.select("*", F.lit(1).alias("side"), tile.alias("col"), every.alias("row"))
    found = materialize(
        own.unionByName(others)
        .select(*place, "row", "col", "side", "vec_id", "unit")
        .groupBy(*place, "row", "col")
        .applyInArrow(_compare(least), "vec_id long, n_links long, linked long"),
        "vector-links",
    )
    labels = component_labels(found.filter("linked IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(counts, "vec_id", "left")
        .join(labels.withColumnRenamed("v", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
