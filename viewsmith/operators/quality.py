"""Constraint checks and key-distribution reports.

Plain Parquet enforces no keys, NOT NULL, foreign keys or CHECK constraints, so
they are checked as jobs. Each check returns the violating rows themselves,
tagged with the rule and column they break; counts are then taken from those
(usually few) rows instead of rescanning the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Check:
    """What to check on one table."""

    table: str
    key: str = "id"
    not_null: tuple[str, ...] = ()
    null_rule: str = "null_value"
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


def violating_rows(df: DataFrame, check: Check, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` that break ``check``, as ``(rule, column_name, <df columns>)``.

    A row breaking several rules appears once per rule. Null keys are not
    duplicates and a null foreign key is not an orphan.
    """
    cols = df.columns

    def tag(rows: DataFrame, rule: str, column: str) -> DataFrame:
        return rows.select(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), *cols)

    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in check.not_null]))
    parts = [df.select(F.lit(check.null_rule).alias("rule"), F.explode(missing).alias("column_name"), *cols)]
    repeated = (df.where(F.col(check.key).isNotNull()).groupBy(check.key).count()
                .where(F.col("count") > 1).select(check.key))
    parts.append(tag(df.join(repeated, check.key, "left_semi"), "duplicate_key", check.key))
    for column, parent in check.foreign_keys:
        ids = parents[parent].select(F.col("id").alias(column))
        parts.append(tag(df.where(F.col(column).isNotNull()).join(ids, column, "left_anti"), "orphan", column))
    for column, values in check.allowed.items():
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        parts.append(tag(bad, "bad_value", column))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def quarantine_rows(rows: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Violating rows in one shape for every table: ``(table_name, rule,
    column_name, key, row)``, the whole row kept as JSON text."""
    payload = [c for c in rows.columns if c not in ("rule", "column_name")]
    return rows.select(F.lit(table).alias("table_name"), "rule", "column_name",
                       F.col(key).cast("bigint").alias("key"),
                       F.to_json(F.struct(*payload)).alias("row"))


def violation_counts(quarantined: DataFrame) -> DataFrame:
    """``(table_name, column_name, rule, violations)`` from quarantined rows:
    duplicate keys count distinct key values, every other rule counts rows."""
    return quarantined.groupBy("table_name", "column_name", "rule").agg(
        F.when(F.col("rule") == "duplicate_key", F.countDistinct("key"))
        .otherwise(F.count(F.lit(1))).alias("violations"))


def top_referenced(child: DataFrame, column: str, edge: str, k: int) -> DataFrame:
    """The ``k`` non-null values of ``column`` referenced by the most rows.

    Counting is a partial aggregation (a hot value is pre-counted per partition),
    and the top ``k`` are taken per partition before one small merge, so neither
    step gathers a whole edge in one task.
    """
    counts = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("children")))
    top = counts.orderBy(F.desc("children"), column).limit(k)
    return top.select(F.lit(edge).alias("edge"), F.col(column).alias("parent_id"), "children")


def rank_within_edge(top: DataFrame) -> DataFrame:
    """Number each edge's rows 1..k by children descending, ties by smaller value.
    The input holds at most ``k`` rows per edge."""
    w = Window.partitionBy("edge").orderBy(F.desc("children"), F.asc("parent_id"))
    return top.select("edge", F.row_number().over(w).alias("rank"), "parent_id", "children")
