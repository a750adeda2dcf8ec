"""Comparing two snapshots of a table by the hash trees over their rows.

A tree sums up a snapshot: keys are hashed into ranges, each leaf holds a digest of all
rows of its range, and each node above one of its children. Two trees are compared from
the top down, so equal halves are never looked into, and only rows in differing leaves
need a join. A tree is small and can be stored with its snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsmith.operators.changelog import snapshot_diff

FAN_OUT = 64
DEPTH = 3  # 262,144 leaves


def leaf_of(key: str, depth: int = DEPTH) -> Column:
    return F.pmod(F.xxhash64(F.lit(2), F.col(key)), F.lit(FAN_OUT ** depth))


def hash_tree(table: DataFrame, key: str = "id", depth: int = DEPTH) -> DataFrame:
    """``(level, node, digest)``: the root is node 0 of level 0, and the children of node n are
    the nodes from n * :data:`FAN_OUT` on, one level below. Parts without rows have no node."""
    digest = F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)")).cast("string")
    level = table.groupBy(leaf_of(key, depth).alias("node")).agg(F.xxhash64(digest, F.count("*")).alias("digest"))
    levels = []
    for number in range(depth, -1, -1):
        levels.append(level.select(F.lit(number).alias("level"), "node", "digest"))
        level = level.groupBy(F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
            F.xxhash64(F.sort_array(F.collect_list(F.struct("node", "digest")))).alias("digest"))
    return reduce(DataFrame.unionByName, levels)


def differing_leaves(before: DataFrame, after: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``node`` of each leaf that is not the same in both trees."""
    differing = None
    for number in range(depth + 1):
        old, new = (tree.where(F.col("level") == number).select("node", "digest") for tree in (before, after))
        if differing is not None:
            below = differing.withColumnRenamed("node", "parent")
            old, new = (nodes.withColumn("parent", F.floor(F.col("node") / FAN_OUT))
                        .join(below, "parent", "left_semi").drop("parent") for nodes in (old, new))
        differing = (new.join(old.withColumnRenamed("digest", "old"), "node", "full")
                     .where(~F.col("digest").eqNullSafe(F.col("old"))).select("node"))
    return differing


def rows_in(table: DataFrame, leaves: DataFrame, key: str = "id", depth: int = DEPTH) -> DataFrame:
    """The rows of ``table`` whose key belongs to one of the leaves."""
    return (table.withColumn("_node", leaf_of(key, depth))
            .join(leaves.withColumnRenamed("node", "_node"), "_node", "left_semi").select(*table.columns))


def tree_diff(before: DataFrame, after: DataFrame, leaves: DataFrame, key: str = "id", depth: int = DEPTH) -> DataFrame:
    """As :func:`snapshot_diff`, joining only the rows of differing ``leaves``."""
    return snapshot_diff(rows_in(before, leaves, key, depth), rows_in(after, leaves, key, depth), key)
