"""Connected components of links between rows, by repeated star contraction.

No component is ever gathered in one place. Every round replaces the links by
fewer or shorter ones: each node's larger neighbours are linked to the smallest
node near it, then each node's smaller neighbours are. The rounds end when every
node is linked to the smallest node of its component and to nothing else; their
number grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsmith.llm.tables import written


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. n-1`` and links ``left[k] - right[k]``: the smallest node
    that each one reaches, itself included."""
    label = np.arange(n)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Large star: larger neighbours of a node are linked to the smallest node near it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Small star: a node and its smaller neighbours are linked to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, both BIGINT, that is
    not itself the smallest of its component. Links from a node to itself, repeated
    links and links with a null end are harmless."""
    current = written(links.where("a <> b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        row = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if row.n == 0 or (row.n, row.h) == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = (row.n, row.h)
        current = written(_to_smallest_below(_to_smallest_neighbour(current)), "links")
