"""Near-duplicate vectors by products of quantised tiles.

Vectors are packed into tiles of bounded size and every tile is compared with
every other, so no pair is left out, however the vectors lie.  Tiles are first
multiplied as 8-bit integers.  The quantisation error of every vector is known,
so most pairs are settled by bounds; only pairs that the bounds leave open are
computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_roots
from tessera.llm.tables import stage

TILE = 1024
# Tiles that a task of the comparison holds at once.
TILES_HELD = 32
TILES = "tile bigint, width bigint, ids binary, vectors binary"


def _unit_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Id and direction of every vector that has one."""
    for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
        values = vector.values if vector.is_valid else None
        if vec_id is None or values is None or not len(values) or values.null_count:
            continue
        row = values.to_numpy().astype(np.float64)
        largest = np.abs(row).max()
        if np.isfinite(largest) and largest > 0:
            row = row / largest
            yield vec_id, row / np.sqrt(row @ row)


def _pack(size: int):
    """One row for up to ``size`` vectors of one length, named by the smallest id in it."""
    def row(width: int, found: list) -> pa.RecordBatch:
        ids = np.array([i for i, _ in found], np.int64)
        return pa.RecordBatch.from_pydict(
            {"tile": [int(ids.min())], "width": [width], "ids": [ids.tobytes()], "vectors": [b"".join(v.tobytes() for _, v in found)]},
            schema=pa.schema([("tile", pa.int64()), ("width", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for vec_id, vector in _unit_vectors(batch):
                found = waiting.setdefault(len(vector), [])
                found.append((vec_id, vector))
                if len(found) == size:
                    yield row(len(vector), waiting.pop(len(vector)))
        for width, found in waiting.items():
            yield row(width, found)

    return pack


class Tile:
    """Unit vectors with their 8-bit codes, scales and rigorous error norms."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(len(self.ids), -1)
        self.scale = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        # A little is added for the rounding of the products themselves.
        self.error = np.linalg.norm(self.vectors - self.codes * self.scale[:, None], axis=1) + 1e-6


def linked(a: Tile, b: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs with a cosine of at least ``threshold``, exactly."""
    # Products of 8-bit codes sum to whole numbers that single precision holds exactly up to 2**24.
    kind = np.float32 if a.codes.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    products = a.codes.astype(kind) @ b.codes.astype(kind).T
    # The least product that any partner in ``b`` could turn into a link; most pairs stay below it.
    least = threshold - a.error - (1 + a.error) * b.error.max()
    least = np.where(least > 0, least / (a.scale * b.scale.max()) - 1, -np.inf)
    i, j = np.nonzero(products >= least.astype(kind)[:, None])
    about = products[i, j] * a.scale[i] * b.scale[j]
    bound = a.error[i] + (1 + a.error[i]) * b.error[j]
    links = about - bound >= threshold
    unsettled = np.flatnonzero((about + bound >= threshold) & ~links)
    for k in range(0, len(unsettled), 1 << 16):
        some = unsettled[k:k + (1 << 16)]
        links[some] = np.einsum("ij,ij->i", a.vectors[i[some]], b.vectors[j[some]]) >= threshold
    return i[links], j[links]


def _compare_tiles(threshold: float):
    """Per vector of a tile pair: links found, and the smallest id it reaches over links within the pair."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, ids, vectors, other_tile, other_ids, other_vectors in zip(*batch.columns):
                a, b = Tile(ids.as_buffer(), vectors.as_buffer()), Tile(other_ids.as_buffer(), other_vectors.as_buffer())
                i, j = linked(a, b, threshold)
                if tile == other_tile:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    nodes, place = np.unique(np.concatenate([a.ids, b.ids]), return_inverse=True)
                    left, right = place[i], place[len(a.ids) + j]
                    counts = np.bincount(left, minlength=len(nodes)) + np.bincount(right, minlength=len(nodes))
                    some = counts > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x[some]) for x in (nodes, counts, nodes[local_roots(len(nodes), left, right)])], names=["vec_id", "n", "root"])

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector (``vec_id``, ``embedding``).

    ``n_links`` counts other vectors at a cosine of at least ``threshold``,
    ``component_id`` is the smallest id reachable over such links, and ``kept``
    marks the vector of that id.  All pairs are compared, so every link is found
    and every reported link is exact; the work grows with the square of the
    number of vectors.

    Vectors that are null, empty, all zero or hold null or non-finite values
    link with nothing, as do vectors of different lengths.  Rows that share an
    id are one vector and do not link with each other.
    """
    vectors = vectors.select("vec_id", "embedding")
    count = math.ceil(vectors.count() / tile) or 1
    tiles = stage(vectors.dropDuplicates(["vec_id"]).repartition(count).mapInArrow(_pack(tile), TILES), "tiles")
    # Both sides are dealt into few parts, and each pair of parts is one task.
    parts = max(math.ceil(2 * math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)), math.ceil(count / TILES_HELD))
    others = tiles.select(*(F.col(name).alias(f"other_{name}") for name in tiles.columns))
    pairs = (tiles.repartition(parts).join(others.repartition(parts).hint("shuffle_replicate_nl"),
                                           (F.col("tile") <= F.col("other_tile")) & (F.col("width") == F.col("other_width")))
             .select("tile", "ids", "vectors", "other_tile", "other_ids", "other_vectors"))
    found = stage(pairs.mapInArrow(_compare_tiles(threshold), "vec_id bigint, n bigint, root bigint"), "tile-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
