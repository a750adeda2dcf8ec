"""The chain model's joined view and change impact.

The view has one row per leaf (``chain_e``) row with all four ancestors. A change
to a row at any level forces the view rows of the leaves below it to be
recomputed. Impact is found for a whole batch of change entries at once, level
by level from the root down: the keys changed at a level are united with the
children of the keys found at the level above, and the next level keeps the rows
whose parent key is in that set. The number of joins is fixed (four), whatever
the batch size, and no key ever passes through the driver.

Every join here goes from a foreign key to a primary key, so Catalyst chooses
the algorithm from measured sizes (adaptive execution broadcasts a side that
turns out small and splits skewed partitions, such as the root that owns a large
share of the tree). Nothing is broadcast by force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsmith.functions.columns import latest_time
from viewsmith.model import CHAIN_LEVELS, VIEW_COLUMNS

A, B, C, D, E = CHAIN_LEVELS


def chain_denormalize(a: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame,
                      synced_at: Column) -> DataFrame:
    """One row per leaf whose whole chain exists, with all ancestors' values.

    ``source_updated_at`` is the latest of the five ``updated_at`` values and
    ``synced_at`` the run's timestamp. Values are copied unchanged. Joins go from
    the leaf outward, so each step joins the growing side to a smaller parent.
    """
    ee = e.select(F.col("id").alias("e_id"), "d_id", "value_e", F.col("updated_at").alias("_ue"))
    dd = d.select(F.col("id").alias("d_id"), "c_id", "value_d", F.col("updated_at").alias("_ud"))
    cc = c.select(F.col("id").alias("c_id"), "b_id", "value_c", F.col("updated_at").alias("_uc"))
    bb = b.select(F.col("id").alias("b_id"), "a_id", "value_b", F.col("updated_at").alias("_ub"))
    aa = a.select(F.col("id").alias("a_id"), F.col("name").alias("a_name"),
                  F.col("updated_at").alias("_ua"))
    joined = ee.join(dd, "d_id").join(cc, "c_id").join(bb, "b_id").join(aa, "a_id")
    return joined.select(
        "e_id", "d_id", "c_id", "b_id", "a_id", "a_name", "value_b", "value_c", "value_d", "value_e",
        latest_time("_ua", "_ub", "_uc", "_ud", "_ue").alias("source_updated_at"),
        synced_at.alias("synced_at"),
    ).select(*VIEW_COLUMNS)


def _entries_for(entries: DataFrame, table: str) -> DataFrame:
    """Keys named by entries for exactly ``table`` (case and spaces count)."""
    return entries.where(F.col("source_table") == F.lit(table)).select(F.col("pk_id").alias("id"))


def impacted_leaves(entries: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame,
                    e: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct leaf ids (``e_id``) whose view rows the entries force to be recomputed.

    An entry on ``chain_a`` reaches leaves through ``chain_b.a_id``; on ``chain_b``
    through ``chain_c.b_id``; on ``chain_c`` through ``chain_d.c_id``; on
    ``chain_d`` through ``chain_e.d_id``; on ``chain_e`` it names the leaf itself
    if that leaf exists. Intermediate rows must exist; the changed row itself
    need not. Other table names impact nothing and ``op`` is ignored.

    The changed keys are de-duplicated once, up front: a row named by a large
    share of the entries collapses in the partial aggregation before any
    shuffle, and all five levels reuse that one exchange instead of rereading
    the log. Semi-joins do not care about repeated keys, so nothing else is
    de-duplicated on the way down; with ``distinct=False`` the result may repeat
    a leaf (enough for counting sketches, and it saves the final shuffle).
    """
    entries = entries.select("source_table", "pk_id").distinct()
    keys_b = (b.join(_entries_for(entries, A.table).withColumnRenamed("id", "a_id"), "a_id", "left_semi")
              .select("id").unionByName(_entries_for(entries, B.table)))
    keys_c = (c.join(keys_b.withColumnRenamed("id", "b_id"), "b_id", "left_semi")
              .select("id").unionByName(_entries_for(entries, C.table)))
    keys_d = (d.join(keys_c.withColumnRenamed("id", "c_id"), "c_id", "left_semi")
              .select("id").unionByName(_entries_for(entries, D.table)))
    by_parent = e.join(keys_d.withColumnRenamed("id", "d_id"), "d_id", "left_semi").select("id")
    named = e.join(_entries_for(entries, E.table), "id", "left_semi").select("id")
    leaves = by_parent.unionByName(named)
    if distinct:
        leaves = leaves.distinct()
    return leaves.withColumnRenamed("id", "e_id")


def leaves_below(b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame) -> dict[str, DataFrame]:
    """For each table above the leaves, ``(id, leaves)``: how many leaves hang below that
    id through existing rows. The row itself need not exist; ids without leaves are left out.

    Leaves are counted per parent and the counts are summed level by level, so a root that
    owns a third of the tree costs each task one number per parent, not its leaves.
    """
    below = e.groupBy(F.col("d_id").alias("id")).agg(F.count(F.lit(1)).alias("leaves"))
    found = {D.table: below}
    for level, table, parent_key in ((C, d, "c_id"), (B, c, "b_id"), (A, b, "a_id")):
        below = (table.select("id", parent_key).join(below, "id")
                 .groupBy(F.col(parent_key).alias("id")).agg(F.sum("leaves").alias("leaves")))
        found[level.table] = below
    return found


def change_fanout(entries: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame) -> DataFrame:
    """Per changed row: distinct entries that name it, the latest one, and leaves impacted."""
    named = entries.groupBy("source_table", "pk_id").agg(
        F.countDistinct("id").alias("entries"), F.max("id").alias("last_id"))
    changed_leaves = _entries_for(named, E.table)
    counts = e.join(changed_leaves, "id", "left_semi").select(
        F.lit(E.table).alias("source_table"), F.col("id").alias("pk_id"), F.lit(1).cast("bigint").alias("leaves"))
    for table, below in leaves_below(b, c, d, e).items():
        counts = counts.unionByName(below.select(F.lit(table).alias("source_table"), F.col("id").alias("pk_id"),
                                                 "leaves"))
    return named.join(counts, ["source_table", "pk_id"], "left").select(
        "source_table", "pk_id", "entries", "last_id", F.coalesce("leaves", F.lit(0)).cast("bigint").alias("impacted"))


def fanout_by_root(a: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame) -> DataFrame:
    """Per root: its direct ``chain_b`` children and the view rows below it (0 if none)."""
    b_rows = b.groupBy(F.col("a_id").alias("id")).agg(F.count(F.lit(1)).alias("b_rows"))
    return (a.select("id").join(b_rows, "id", "left").join(leaves_below(b, c, d, e)[A.table], "id", "left")
            .select(F.col("id").alias("a_id"), F.coalesce("b_rows", F.lit(0)).alias("b_rows"),
                    F.coalesce("leaves", F.lit(0)).alias("leaves")))


def dropped_leaves(a: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame) -> DataFrame:
    """Leaves missing from the view, with the first missing link walking up.

    Level by level: leaves whose parent is absent are found by an anti-join, the
    rest go one level up by an inner join. Parent keys are never null in the
    chain, and no outer join produces null keys, so no shuffle partition collects
    the broken chains.
    """
    up = e.select(F.col("id").alias("e_id"), F.col("d_id").alias("_k"))
    steps = ((d, "c_id", "no_d"), (c, "b_id", "no_c"), (b, "a_id", "no_b"), (a, None, "no_a"))
    result = None
    for parent, next_key, reason in steps:
        missing = (up.join(parent.select(F.col("id").alias("_k")), "_k", "left_anti")
                   .select("e_id", F.lit(reason).alias("reason")))
        result = missing if result is None else result.unionByName(missing)
        if next_key is not None:
            up = (up.join(parent.select(F.col("id").alias("_k"), F.col(next_key).alias("_next")), "_k")
                  .select("e_id", F.col("_next").alias("_k")))
    return result


def view_drift(view: DataFrame, fresh: DataFrame) -> DataFrame:
    """``(e_id, status)`` for leaves whose maintained view row differs from a fresh
    join: 'missing' (joins now, absent from the view), 'extra' (in the view, no
    longer joins) or 'stale' (any column other than ``synced_at`` differs)."""
    compared = [c for c in VIEW_COLUMNS if c not in ("e_id", "synced_at")]
    now = fresh.select("e_id", F.struct(*compared).alias("_now"))
    kept = view.select("e_id", F.struct(*compared).alias("_kept"))
    joined = now.join(kept, "e_id", "full")
    status = (F.when(F.col("_kept").isNull(), F.lit("missing"))
              .when(F.col("_now").isNull(), F.lit("extra"))
              .when(~F.col("_now").eqNullSafe(F.col("_kept")), F.lit("stale")))
    return joined.select("e_id", status.alias("status")).where(F.col("status").isNotNull())
