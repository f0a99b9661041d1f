"""Near copies of embedding vectors, by lattice hashing.

A vector's direction is projected to a few 8-dimensional spaces and rounded in
each to the closest point of the E8 lattice, the densest packing there.  The
points together are a cell; a vector is filed under its own cell and the
neighbouring ones it lies closest to, in several tables.  Vectors that share a
cell are compared exactly.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.blocks import blocks, in_blocks, shared_keys
from logscope.llm.rolling import rolling_hashes
from logscope.operators.components import connected_components
from logscope.session import shared_dir
from logscope.sources.tables import read_table

SIMILARITY = 0.95
TABLES = 12
SPACES = 3  # 8-dimensional projections that make up a cell
SCALE = 2.0  # size of a lattice cell; projected unit vectors have components of about 1
PROBES = 4  # neighbouring cells that a vector is filed under besides its own
BATCH = 2048  # vectors that are hashed together


@functools.cache
def shortest_steps() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, the steps between neighbouring points."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half, float)


def _closest_even(x: np.ndarray) -> np.ndarray:
    """The closest integer points whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1.0, -1.0)
    return point


def closest_points(x: np.ndarray) -> np.ndarray:
    """The closest point of the E8 lattice to each row of eight numbers."""
    whole, half = _closest_even(x), _closest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(directions: np.ndarray) -> np.ndarray:
    """The distinct-by-table cell hashes of unit vectors: rows x (TABLES * (1 + PROBES))."""
    n, size = directions.shape
    steps = shortest_steps()
    out = np.empty((n, TABLES, 1 + PROBES), np.uint64)
    for table in range(TABLES):
        planes = np.random.default_rng((size, table)).normal(size=(size, SPACES, 8)) / SCALE
        points = np.einsum("nd,dsk->nsk", directions, planes)
        own = closest_points(points.reshape(-1, 8)).reshape(points.shape)
        # Added squared distance of each neighbour: |step|^2 - 2 * offset . step
        farther = (2 - 2 * (points - own) @ steps.T).reshape(n, -1)
        nearest = np.argpartition(farther, PROBES, axis=1)[:, :PROBES]
        for probe in range(1 + PROBES):
            cell = own.copy()
            if probe:
                space, step = np.divmod(nearest[:, probe - 1], len(steps))
                cell[np.arange(n), space] += steps[step]
            whole = (2 * cell).astype(np.int64).reshape(n, -1).astype(np.uint64)
            out[:, table, probe] = hash_rows(whole, table)
    return out.reshape(n, -1)


def hash_rows(rows: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each row of integers."""
    salted = np.insert(rows, 0, np.uint64(salt), axis=1)
    return rolling_hashes(salted.ravel(), salted.shape[1])[::salted.shape[1]]


def direction(vector: list | None) -> np.ndarray | None:
    """The unit vector, or none if there is no direction to compare."""
    if not vector or None in vector:
        return None
    x = np.array(vector, np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()  # no overflow in the squares
    return x / np.sqrt(x @ x)


def _directions(vectors: pa.Array) -> pa.Array:
    found = [direction(v) for v in vectors.to_pylist()]
    return pa.array([None if d is None else d.astype("<f8").tobytes() for d in found], pa.binary())


def _cells(directions: pa.Array) -> pa.Array:
    data = directions.to_pylist()
    out: list = [None] * len(data)
    for size in {len(d) for d in data}:
        rows = [i for i, d in enumerate(data) if len(d) == size]
        for start in range(0, len(rows), BATCH):
            some = rows[start:start + BATCH]
            found = cells(np.frombuffer(b"".join(data[i] for i in some), "<f8").reshape(len(some), -1))
            for i, keys in zip(some, found.view(np.int64)):
                out[i] = np.unique(keys)
    return pa.array(out, pa.list_(pa.int64()))


def new_links(key: int, directions: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Which vectors of a bucket are linked, for pairs that share no smaller key.

    Each pair is so counted once, in the first of the buckets it shares.
    """
    near = directions @ directions.T >= SIMILARITY
    np.fill_diagonal(near, False)
    linked = np.flatnonzero(near.any(axis=1))
    if len(linked):
        smaller = [keys[i][keys[i] < key] for i in linked]
        owner = np.repeat(np.arange(len(linked)), [len(s) for s in smaller])
        _, column = np.unique(np.concatenate(smaller), return_inverse=True)
        for start in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
            some = (column >= start) & (column < start + 4096)
            has = np.zeros((len(linked), 4096), np.float32)
            has[owner[some], column[some] - start] = 1
            near[np.ix_(linked, linked)] &= has @ has.T == 0
    return near


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a block: rows it links to there, and the first vector it reaches."""
    for block in blocks(batches):
        rows = {name: block.column(name).to_pylist() for name in ("id", "part", "n", "direction", "keys")}
        sizes = np.array([len(d) for d in rows["direction"]])
        left, right = block.column("left")[0].as_py(), block.column("right")[0].as_py()
        part = np.array(rows["part"])
        for size in np.unique(sizes).tolist():
            some = np.flatnonzero(sizes == size)
            if len(some) < 2:
                continue
            vectors = np.frombuffer(b"".join(rows["direction"][i] for i in some), "<f8").reshape(len(some), -1)
            near = new_links(block.column("key")[0].as_py(), vectors, [np.array(rows["keys"][i]) for i in some])
            if left != right:
                # Pairs within a part count in one of its blocks only: that with part 0, or 0 with 1.
                own = part[some]
                within = own[:, None] == own[None, :]
                counted = (own == right) & (left == 0) | (own == 0) & (right == 1)
                near &= ~within | counted[:, None]
            linked = np.flatnonzero(near.any(axis=1))
            if len(linked):
                ids, n = np.array(rows["id"])[some], np.array(rows["n"])[some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(near[linked] @ n), pa.array(ids[reached(near)[linked]])],
                    names=["a", "n", "b"])


def reached(near: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row it reaches."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        if label[i] < 0:
            front = np.zeros(len(near), bool)
            front[i] = True
            while front.any():
                label[front] = i
                front = near[front].any(axis=0) & (label < 0)
    return label


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector: ``id_col``, n_links, component_id and kept.

    Vectors whose cosine is ``SIMILARITY`` or more are linked; n_links counts
    the other rows a vector is linked with, component_id is the smallest id it
    reaches, kept marks that vector.  Null or zero vectors, those with null or
    non-finite components and rows with a null id link with nothing; vectors
    of different lengths are not compared.  Repeated rows count as rows of
    their own; other columns are ignored; an empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .select("id", F.when(F.col("id").isNotNull(), F.arrow_udf(_directions, "binary")("vector"))
                    .alias("direction")).checkpoint())
    # Vectors of one direction are compared once, for the smallest of their ids.
    same = (rows.where("direction IS NOT NULL").groupBy("direction")
            .agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint())
    filed = same.withColumn("keys", F.arrow_udf(_cells, "array<long>")("direction")).checkpoint()
    places = shared_keys(filed.select(F.explode("keys").alias("key"), F.col("first").alias("id")))
    found = (in_blocks(places.join(filed.withColumnRenamed("first", "id"), "id"))
             .mapInArrow(_link, "a long, n long, b long").checkpoint())
    groups = connected_components(found.select("a", "b"))
    linked = found.groupBy("a").agg(F.sum("n").alias("others"))
    # Put together and kept before the rows join it: Spark then splits the rows of a very common direction.
    told = (same.join(linked.withColumnRenamed("a", "first"), "first", "left")
            .join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select("direction", "first", "n", "others", "component").checkpoint())
    component = F.coalesce("component", "first", "id")
    return (rows.join(told, "direction", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to near copies and its group."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
