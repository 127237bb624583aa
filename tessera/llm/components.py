"""Connected components of links between rows, inside a task and across a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of ``0..count-1`` that each number reaches over the links."""
    roots = np.arange(count)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        roots = roots[roots]
        if np.array_equal(roots, before):
            break
    return roots


def _least_neighbours(pairs: DataFrame) -> DataFrame:
    return stage(pairs.groupBy("a").agg(F.min("b").alias("least")), "neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it sees.  The number
    of links never grows and all become stars.  Only per-node minima are
    aggregated, so a node with very many links is no burden.  Nulls are ignored.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = stage(ordered(links), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.join(_least_neighbours(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        links = stage(larger.distinct(), "links")
        least = _least_neighbours(links)
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(ordered(smaller.union(least)), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
