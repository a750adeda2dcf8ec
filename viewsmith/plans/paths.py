"""Paths from every leaf up to its root, kept so that a change's impact is looked up.

Finding the leaves below a changed row takes a walk down the chain tables. With the keys
of all ancestors stored per leaf, it takes one look at the paths. The price is to keep
them current: :func:`refresh_paths` compares all of them with the chain tables, and
:func:`update_paths` does so only for leaves that a set of changed rows touches. Both
write only paths that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.model import CHAIN_LEVELS
from viewsmith.plans.chain_view import VIEW, ChainState
from viewsmith.sources.store import TableStore

PATHS = "leaf_paths"
KEYS = ["d_id", "c_id", "b_id", "a_id"]


def stored_paths(state: ChainState) -> DataFrame:
    """The paths as last written; before that, those of the view's rows."""
    if state.store.has(PATHS):
        return state.store.read(PATHS)
    return state.view().select("e_id", *KEYS)


def leaf_paths(leaves: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame) -> DataFrame:
    """``e_id`` and the keys of its ancestors. A key is kept where its own row is absent;
    all keys above it are null then."""
    paths = leaves.select(F.col("id").alias("e_id"), "d_id")
    for table, key, above in ((d, "d_id", "c_id"), (c, "c_id", "b_id"), (b, "b_id", "a_id")):
        paths = paths.join(table.select(F.col("id").alias(key), above), key, "left")
    return paths.select("e_id", *KEYS)


def path_changes(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """``paths`` with ``change``: ``new`` without a stored path, ``moved`` if any key differs from
    it (a null from a value, too), else ``same``."""
    keys = F.struct(*KEYS)
    return paths.join(stored.select("e_id", keys.alias("_stored")), "e_id", "left").select(
        "e_id", *KEYS, F.when(F.col("_stored").isNull(), "new").when(~keys.eqNullSafe(F.col("_stored")), "moved")
        .otherwise("same").alias("change"))


def refresh_paths(state: ChainState) -> DataFrame:
    """Bring all paths up to date; returns them with their ``change``. Paths of leaves that
    no longer exist go, and paths that did not change stay as stored."""
    store, stored = state.store, stored_paths(state)
    _, b, c, d, e = state.chain()
    found = store.stage("path_changes", path_changes(leaf_paths(e, b, c, d), stored), kind="append")
    changes = store.read_staged(found)
    if store.has(PATHS):
        gone = stored.select("e_id").join(changes.select("e_id"), "e_id", "left_anti")
        store.write(PATHS, gone, kind="delete", key="e_id", skip_empty=True)
        store.write(PATHS, changes.where("change <> 'same'").drop("change"), kind="upsert", key="e_id", skip_empty=True)
    else:
        store.write(PATHS, changes.drop("change"))
    return changes


def impacted_by_path(paths: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct ``e_id`` of the leaves that changed rows ``(source_table, pk_id)`` impact: those
    whose path holds the key at the level of its table."""
    named = entries.select("source_table", "pk_id").distinct()
    keys = [level.parent_key for level in CHAIN_LEVELS[1:]] + ["e_id"]
    found = [paths.join(named.where(F.col("source_table") == F.lit(level.table)).select(F.col("pk_id").alias(key)),
                        key, "left_semi").select("e_id") for level, key in zip(CHAIN_LEVELS, keys)]
    return reduce(DataFrame.unionByName, found).distinct()


def update_paths(state: ChainState, entries: DataFrame) -> int:
    """Bring the paths of leaves up to date that changed rows ``(source_table, pk_id)`` touch,
    inserted, moved and deleted ones included; returns how many paths changed."""
    store, (_, b, c, d, e) = state.store, state.chain()
    if not store.has(PATHS):
        refresh_paths(state)
    stored = store.read(PATHS)
    with store.scratch() as written:
        named = entries.where(F.col("source_table") == F.lit(CHAIN_LEVELS[-1].table)).select(F.col("pk_id").alias("e_id"))
        touched = written(impacted_by_path(stored, entries).unionByName(named).distinct())
        leaves = written(e.join(touched.withColumnRenamed("e_id", "id"), "id", "left_semi"))
        before = stored.join(touched, "e_id", "left_semi")
        changed = written(path_changes(leaf_paths(leaves, b, c, d), before).where("change <> 'same'").drop("change"))
        gone = written(before.select("e_id").join(leaves.select(F.col("id").alias("e_id")), "e_id", "left_anti"))
        parts = [store.write(PATHS, rows, kind=kind, key="e_id", skip_empty=True)
                 for rows, kind in ((gone, "delete"), (changed, "upsert"))]
    return sum(part.rows for part in parts if part)


def ancestor_paths(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The folder's leaves with the keys of all their ancestors, and how each path differs
    from the one in the folder's view."""
    return refresh_paths(ChainState(spark, folder, store or TableStore.fresh(spark, "ancestor_paths"), given_view=True))


CURRENT_PATHS_SQL = f"""
SELECT e.id AS e_id, e.d_id, d.c_id, c.b_id, b.a_id,
       CASE WHEN v.e_id IS NULL THEN 'new'
            WHEN (e.d_id, d.c_id, c.b_id, b.a_id) IS DISTINCT FROM (v.d_id, v.c_id, v.b_id, v.a_id) THEN 'moved'
            ELSE 'same' END AS change
FROM chain_e e LEFT JOIN chain_d d ON d.id = e.d_id LEFT JOIN chain_c c ON c.id = d.c_id
LEFT JOIN chain_b b ON b.id = c.b_id LEFT JOIN {VIEW} v ON v.e_id = e.id
"""
