"""Keyed changes to source tables: labelled value updates, cascading deletes,
repeatable samples and key assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsmith.functions.columns import change_label, stable_hash
from viewsmith.model import CHAIN_LEVELS
from viewsmith.operators.ordering import first_rows


def value_updates(batch: DataFrame) -> DataFrame:
    """``(source_table, pk_id, n)`` for each chain row a batch of entries names:
    ``n`` is the highest entry id naming it. Only exact chain table names count."""
    names = [level.table for level in CHAIN_LEVELS]
    return (batch.where(F.col("source_table").isin(*names))
            .groupBy("source_table", "pk_id").agg(F.max("id").alias("n")))


def value_changes(table: DataFrame, table_name: str, value_col: str, updates: DataFrame,
                  updated_at: Column) -> DataFrame:
    """``(source_table, id, old_value, new_value, updated_at)`` for the named rows that
    ``table`` has; the new value is ``{table}_{id}_u{n}``."""
    named = (updates.where(F.col("source_table") == F.lit(table_name))
             .select(F.col("pk_id").alias("id"), "n"))
    new_value = change_label(F.lit(table_name), F.col("id"), F.concat(F.lit("u"), F.col("n").cast("string")))
    return table.join(named, "id").select(
        F.lit(table_name).alias("source_table"), "id", F.col(value_col).alias("old_value"),
        new_value.alias("new_value"), updated_at.alias("updated_at"))


def with_values(table: DataFrame, value_col: str, changes: DataFrame) -> DataFrame:
    """``table`` with the new values and times of :func:`value_changes`."""
    new = changes.select("id", F.col("new_value").alias("_value"), F.col("updated_at").alias("_time"))
    later = {value_col: F.coalesce("_value", value_col).alias(value_col),
             "updated_at": F.when(F.col("_value").isNotNull(), F.col("_time")).otherwise(F.col("updated_at"))
             .alias("updated_at")}
    return table.join(new, "id", "left").select(*[later.get(c, F.col(c)) for c in table.columns])


def cascade_level(table: DataFrame, table_name: str, targets: DataFrame, removed_above: DataFrame | None,
                  parent_key: str | None) -> DataFrame:
    """``(table_name, id)`` of the rows of one level that a cascading delete removes:
    the rows ``targets`` name at this level, and the rows whose parent key is an
    id removed at the level above. Rows whose parent was already missing are not
    touched."""
    named = targets.where(F.col("table_name") == F.lit(table_name)).select("id")
    here = table.join(named, "id", "left_semi").select("id")
    if removed_above is not None and parent_key:
        below = table.join(removed_above.select(F.col("id").alias(parent_key)), parent_key,
                           "left_semi").select("id")
        here = here.unionByName(below)
    return here.distinct().select(F.lit(table_name).alias("table_name"), "id")


def sample_by_hash(df: DataFrame, n: int, seed: int, key: str = "id") -> DataFrame:
    """``min(n, rows)`` rows chosen by a seeded hash of the key.

    Every key is equally likely to be chosen, and the choice depends only on the
    seed and the keys, never on partitioning or cluster size.
    """
    return first_rows(df.withColumn("_h", stable_hash(seed, F.col(key))), "_h", n, (key,)).drop("_h")


def max_key(df: DataFrame, key: str = "id", default: int = 0) -> Column:
    """The highest key (``default`` for an empty table) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(key), F.lit(default))).scalar()
