"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints that differ in at most ``r`` bits are found by comparing only
those that agree under some mask.  The masks come from vectors over GF(2): every
bit position gets a vector of ``r + 1`` coordinates, and every non-zero vector
``v`` gives the mask of the positions whose vector has an odd product with ``v``.
Any ``r`` vectors leave some ``v`` orthogonal to all of them, so for every pair
within the radius at least one mask avoids all differing bits: no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_roots
from tessera.llm.tables import add_columns, quoted, stage

HASH_SEED = 42
# Buckets up to this size are compared pair by pair; larger ones meet at midpoints.
CROWD = 2048
# Rows whose buckets are compared at once with shifted copies of themselves.
SMALL_BUCKET = 32
# Rows of a larger bucket that are compared with the rest of it at once.
STRIP = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    size = min(shingle, len(words))
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(distance: int) -> list[int]:
    """Masks of which at least one avoids any ``distance`` bits, as signed 64-bit integers."""
    vectors = (2 << distance) - 1
    masks = [sum(1 << i for i in range(64) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bucket_links(prints: np.ndarray, bucket: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside buckets, given one after the other; as few as keep linked rows connected."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    sizes = np.diff(starts, append=len(bucket))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for shift in range(1, min(SMALL_BUCKET, int(sizes.max(initial=1)))):
        a = np.flatnonzero((bucket[shift:] == bucket[:-shift]) & (np.repeat(sizes, sizes)[shift:] <= SMALL_BUCKET))
        near = np.bitwise_count(prints[a] ^ prints[a + shift]) <= distance
        left.append(a[near])
        right.append(a[near] + shift)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        own = prints[start:start + size]
        roots = np.arange(size)
        # Near copies can all link to each other, so only a strip of the pairs is held at once.
        for i in range(0, size, STRIP):
            a, b = np.nonzero(np.bitwise_count(own[i:i + STRIP, None] ^ own[i:]) <= distance)
            roots = local_roots(int(size), np.concatenate([a + i, np.arange(size)]), np.concatenate([b + i, roots]))
        tied = np.flatnonzero(roots != np.arange(size))
        left.append(start + tied)
        right.append(start + roots[tied])
    a, b = np.concatenate(left), np.concatenate(right)
    roots = local_roots(len(prints), a, b)
    tied = np.flatnonzero(roots != np.arange(len(prints)))
    return tied, roots[tied]


def _compare_buckets(distance: int, crowd: int):
    """Reads rows sorted by bucket; yields links, and the members of crowded buckets without one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        rest = np.empty((3, 0), np.int64)
        crowded = None
        for batch in batches:
            held = np.concatenate([rest, np.stack([batch.column(n).to_numpy() for n in ("mask", "key", "fingerprint")])], axis=1)
            if crowded is not None:
                inside = (held[0] == crowded[0]) & (held[1] == crowded[1])
                yield rows(held[2][inside], [None] * int(inside.sum()))
                held = held[:, ~inside]
                if not held.shape[1]:
                    rest = held
                    continue
                crowded = None
            change = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            last = int(change[-1]) if len(change) else 0
            yield from _whole_buckets(held[:, :last], distance, crowd, rows)
            rest = held[:, last:]
            if rest.shape[1] > crowd:
                crowded = rest[:2, 0]
                yield rows(rest[2], [None] * rest.shape[1])
                rest = rest[:, :0]
        yield from _whole_buckets(rest, distance, crowd, rows)

    return compare


def _whole_buckets(held: np.ndarray, distance: int, crowd: int, rows) -> Iterator[pa.RecordBatch]:
    if not held.shape[1]:
        return
    bucket = np.cumsum((np.diff(held[0], prepend=held[0, 0]) != 0) | (np.diff(held[1], prepend=held[1, 0]) != 0))
    large = np.bincount(bucket)[bucket] > crowd
    if large.any():
        yield rows(held[2][large], [None] * int(large.sum()))
    prints = held[2][~large]
    a, b = _bucket_links(prints.view(np.uint64), bucket[~large], distance)
    yield rows(prints[a], prints[b])


def _midpoints(distance: int):
    """Every fingerprint with all words up to half the distance (rounded up) away.

    Two fingerprints are within the distance exactly if some word is within half
    of it from both, rounded up for one and down for the other; rows of the
    latter are ``inner``.
    """
    flips = [f for size in range((distance + 1) // 2 + 1) for f in combinations(range(64), size)]
    masks = np.array([sum(1 << i for i in f) for f in flips], np.uint64)
    inner = np.array([len(f) <= distance // 2 for f in flips])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for i in range(0, len(prints), 256):
                own = prints[i:i + 256].view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own.view(np.int64), len(masks))), pa.array((own[:, None] ^ masks).ravel().view(np.int64)),
                     pa.array(np.tile(inner, len(own)))], names=["fingerprint", "midpoint", "inner"])

    return expand


def link_fingerprints(prints: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values up to ``distance`` bits apart.

    Two values are connected by these links exactly if a chain of such pairs
    joins them; not every pair is listed.
    """
    masks = F.array(*[F.struct(F.lit(i).cast("bigint").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(covering_masks(distance))])
    keyed = prints.select("fingerprint", F.inline(masks))
    found = stage(keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
                  .mapInArrow(_compare_buckets(distance, crowd), "a bigint, b bigint"), "bucket-links")
    crowded = found.filter("b is null").select(F.col("a").alias("fingerprint")).distinct()
    met = crowded.mapInArrow(_midpoints(distance), "fingerprint bigint, midpoint bigint, inner boolean")
    least = stage(met.groupBy("midpoint").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("b"), F.count(F.lit(1)).alias("n"))
                  .filter("b is not null and n > 1").drop("n"), "midpoints")
    through = met.join(least, "midpoint").select(F.col("fingerprint").alias("a"), "b").filter("a != b")
    return found.filter("b is not null").union(through).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` among documents joined by chains
    of fingerprints at most ``distance`` bits apart.  Words are split at ASCII
    white space and lower-cased in A-Z; a text with fewer than ``shingle`` words
    is one shingle.  Null and empty texts share the fingerprint zero.  Repeated
    rows give repeated results; rows without an id never name a group.
    """
    def start():
        return lambda batch: [pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], pa.int64())]

    prints = stage(add_columns(docs.select("doc_id", "text"), "fingerprint bigint", start).drop("text"), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = connected_components(link_fingerprints(distinct, distance))
    joined = stage(distinct.join(parts, distinct["fingerprint"] == parts["node"], "left")
                   .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-parts")
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage(joined.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents, columns unchanged, that have the smallest id of their near-duplicate group.

    Of repeated rows with that id all stay; documents without an id stay too.
    """
    groups = group_near_duplicates(docs, shingle, distance)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*map(quoted, docs.columns))
