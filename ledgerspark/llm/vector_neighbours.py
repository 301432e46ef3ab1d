"""Near-duplicate vectors: lattice hashing with E8, then exact cosines.

Unit vectors are projected at random onto eight dimensions and decoded to the
nearest point of the E8 lattice, whose cells are close to round.  Vectors with
a high cosine mostly fall into one cell; for those near its border, each
vector is also entered in the neighbouring cell that is closest to it.
Several projections make it unlikely that a pair meets in none.  Within a cell
the cosine is computed in double precision, so no pair below the threshold is
ever linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored
from ledgerspark.llm.words import mix
from ledgerspark.operators.components import connected_components

TABLES = 4
# Lattice cells per unit of length: larger values make cells smaller, for tables with more vectors of one label.
CELL_SCALE = 2.0
# Vectors compared in one task; larger cells are compared part by part.
PART_VECTORS = 1000


@cache
def _neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    whole = []
    for places in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[list(places)] = signs
            whole.append(step)
    halves = [np.array(s) / 2 for s in product((1.0, -1.0), repeat=8) if np.prod(s) > 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: whole numbers with an even sum, or those moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


@cache
def _projection(length: int, table: int) -> np.ndarray:
    """Eight random orthogonal directions (fewer for shorter vectors), scaled to keep distances on average."""
    random = np.random.default_rng((length, table)).normal(size=(length, max(8, length)))
    directions = np.linalg.qr(random)[0][:, :8]
    return np.pad(directions * np.sqrt(length / directions.shape[1]), ((0, 0), (0, 8 - directions.shape[1])))


def lattice_cells(unit: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Per unit vector its own cell and the closest other one in each table, as hashes that ``group`` sets apart."""
    cells = []
    for table in range(TABLES):
        x = unit @ _projection(unit.shape[1], table) * CELL_SCALE
        own = nearest_lattice_points(x)
        off = x - own
        # Of the neighbours, the closest one lies most in the direction of the vector's offset from its own cell.
        steps = _neighbour_steps()
        other = own + steps[(off @ steps.T).argmax(1)]
        for point in (own, other):
            code = group + np.uint64(table)
            for value in (2 * point).astype(np.int64).view(np.uint64).T:
                code = mix(code * np.uint64(31) + value)
            cells.append(code)
    return np.stack(cells, 1)


def _unit_rows(column: pa.Array, length: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very large or small numbers have no square
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors with their cells; vectors of each length by themselves."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column("vector")], np.int64)
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            unit = _unit_rows(part.column("vector"), int(length))
            group = mix(part.column("label").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(length << 40))
            cells = lattice_cells(unit, group).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("class"), part.column("held"), pa.array([u.tobytes() for u in unit], pa.binary()), pa.array(list(cells))],
                names=["class", "held", "unit", "cells"],
            )


def _compare(cosine: float) -> callable:
    """Of one cell, or two parts of a large one: per vector its new links, and the smallest vector it is joined with here."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class")
        unit = np.array([np.frombuffer(u, np.float64) for u in rows["unit"]])
        cells, held, part = np.array(rows["cells"].tolist()), rows["held"].to_numpy(), rows["part"].to_numpy()
        n, cell = len(rows), rows["cell"].iloc[0]
        across = rows["first"].iloc[0] != rows["second"].iloc[0]
        links, near = np.zeros(n, np.int64), np.zeros((n, n), bool)
        for a in range(0, n, 256):
            block = unit[a : a + 256] @ unit.T >= cosine
            block[np.arange(len(block)), np.arange(a, a + len(block))] = False
            if across:
                block &= part[a : a + 256, None] != part[None]
            near[a : a + 256] = block
            i, j = np.nonzero(block)
            # A pair may share several cells and counts in the smallest.
            smallest = np.full(len(i), np.iinfo(np.int64).max)
            for k in range(cells.shape[1]):
                mine = cells[i + a, k]
                smallest = np.where((cells[j] == mine[:, None]).any(1), np.minimum(smallest, mine), smallest)
            first = smallest == cell
            links[a : a + 256] += np.bincount(i[first], held[j[first]], len(block)).astype(np.int64)
        joined = np.arange(n)
        while True:
            least = np.minimum(joined, np.where(near, joined[None], n).min(1, initial=n))
            if (least == joined).all():
                break
            joined = least
        names = rows["class"].to_numpy()
        linked = near.any(1)
        return pd.DataFrame({"src": names[linked], "dst": names[joined[linked]], "links": links[linked]})

    return run


def vector_components(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.98
) -> DataFrame:
    """Per row of ``vectors``: ``id``, ``links`` (other rows linked with it) and ``component``.

    Only vectors with equal labels and lengths link.  Null labels, null or
    empty vectors, zero vectors and those with null or non-finite numbers link
    with nothing.  ``component`` is the smallest id reachable by links, the
    row's own included.  Repeated rows link with each other.
    """
    value = F.col(vector_column)
    usable = (
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0) & F.col(label_column).isNotNull()
    )
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.when(usable, F.xxhash64(label_column, vector_column)).alias("class"),
        value.alias("vector"),
        F.xxhash64(label_column).alias("label"),
    )
    classes = rows.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("held"), F.min("id").alias("least")
    )
    classes = stored(classes, "vector-classes")
    placed = stored(
        classes.select("class", "label", "vector", "held").mapInArrow(_place, "class long, held long, unit binary, cells array<long>"), "vector-cells"
    )
    entries = placed.select("class", F.explode(F.array_distinct("cells")).alias("cell"))
    parts = F.ceil(F.col("in_cell") / PART_VECTORS)
    crowded = entries.groupBy("cell").agg(F.count("*").alias("in_cell")).where("in_cell > 1").select("cell", parts.alias("parts"))
    part = F.pmod(F.xxhash64("class"), "parts")
    # Each part meets every other one once, and itself when the cell has no other.
    pairs = entries.join(crowded, "cell").withColumn("part", part).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    compared = (
        pairs.select("cell", "class", "part", F.least("part", "with").alias("first"), F.greatest("part", "with").alias("second"))
        .join(placed, "class")
        .groupBy("cell", "first", "second")
        .applyInPandas(_compare(cosine), "src long, dst long, links long")
    )
    found = stored(compared, "vector-links")
    counts = found.groupBy("src").agg(F.sum("links").alias("links")).withColumnRenamed("src", "class")
    edges = found.where("src <> dst").select("src", "dst", F.lit(0).alias("all"))
    joined = connected_components(edges, "all").select(F.col("node").alias("class"), F.col("component").alias("group"))
    grouped = stored(classes.select("class", "held", "least").join(joined, "class", "left").join(counts, "class", "left"), "vector-groups")
    heads = grouped.where("group is not null").groupBy("group").agg(F.min("least").alias("head"))
    described = grouped.join(heads, "group", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("held") - 1).alias("links"), F.coalesce("head", "least").alias("component")
    )
    return rows.select("id", "class").join(described, "class", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with how many others it links with, its component, and whether it is the one to keep of it."""
    found = vector_components(read_table(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id").eqNullSafe(F.col("component"))).alias("kept")
    )
