"""Constraint checks of both models and the change log, and the key skew report.

Each check writes the violating rows to a quarantine table (tagged with table,
rule and column, the row itself kept as JSON) and leaves the sources unchanged.
The counts are then taken from the quarantine, which is small, rather than from
another pass over the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewsmith.model import CHAIN_TABLES, LOG_OPS, LOG_TABLE_NAMES
from viewsmith.operators.quality import (Check, quarantine_rows, rank_within_edge, top_referenced,
                                         violating_rows, violation_counts)
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources

ORDER_CHECKS = (
    Check("customers", not_null=("id",), null_rule="null_key"),
    Check("products", not_null=("id",), null_rule="null_key"),
    Check("shop_orders", not_null=("id",), null_rule="null_key",
          foreign_keys=(("customer_id", "customers"),)),
    Check("order_items", not_null=("id",), null_rule="null_key",
          foreign_keys=(("order_id", "shop_orders"), ("product_id", "products"))),
)

CHAIN_CHECKS = tuple(
    Check(spec.name, not_null=spec.not_null,
          foreign_keys=tuple((fk.column, fk.parent) for fk in spec.foreign_keys))
    for spec in CHAIN_TABLES
)

LOG_CHECK = Check("change_triggers", not_null=("id", "source_table", "pk_id", "op", "created_at"),
                  allowed={"source_table": LOG_TABLE_NAMES, "op": LOG_OPS})

FANOUT_EDGES = (
    ("shop_orders", "customer_id"), ("order_items", "order_id"), ("order_items", "product_id"),
    ("chain_b", "a_id"), ("chain_c", "b_id"), ("chain_d", "c_id"), ("chain_e", "d_id"),
)


def run_checks(spark: SparkSession, sources: Sources, checks: tuple[Check, ...],
               store: TableStore) -> DataFrame:
    """Write every violating row to the quarantine table in one job and one
    commit, then count ``(table_name, column_name, rule, violations)`` from it."""
    tagged = None
    for check in checks:
        parents = {parent: sources[parent] for _, parent in check.foreign_keys}
        rows = quarantine_rows(violating_rows(sources[check.table], check, parents), check.table, check.key)
        tagged = rows if tagged is None else tagged.unionByName(rows)
    staged = store.write("quarantine", tagged, kind="snapshot")
    return violation_counts(store.read_staged(staged))


def constraint_check_orders(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Keys and references of the order model: null and duplicate ids, orphans."""
    store = store or TableStore.fresh(spark, "constraint_check_orders")
    return run_checks(spark, Sources(spark, folder), ORDER_CHECKS, store)


def constraint_check_chain(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Keys, NOT NULL columns and parent references of the chain tables."""
    store = store or TableStore.fresh(spark, "constraint_check_chain")
    return run_checks(spark, Sources(spark, folder), CHAIN_CHECKS, store)


def constraint_check_log(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Key, NOT NULL columns and allowed table names and ops of the change log."""
    store = store or TableStore.fresh(spark, "constraint_check_log")
    return run_checks(spark, Sources(spark, folder), (LOG_CHECK,), store).drop("table_name")


def top_fanout_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most referenced parent keys of every foreign-key edge."""
    src = Sources(spark, folder)
    top = None
    for table, column in FANOUT_EDGES:
        part = top_referenced(src[table], column, f"{table}.{column}", k)
        top = part if top is None else top.unionByName(part)
    return rank_within_edge(top)


ORDER_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'customers' AS table_name, 'id' AS column_name, 'null_key' AS rule,
         count(*) FILTER (WHERE id IS NULL) AS violations FROM customers
  UNION ALL SELECT 'products', 'id', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM products
  UNION ALL SELECT 'shop_orders', 'id', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM shop_orders
  UNION ALL SELECT 'order_items', 'id', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM order_items
  UNION ALL SELECT 'customers', 'id', 'duplicate_key', count(*) FROM
      (SELECT id FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'products', 'id', 'duplicate_key', count(*) FROM
      (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'shop_orders', 'id', 'duplicate_key', count(*) FROM
      (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'order_items', 'id', 'duplicate_key', count(*) FROM
      (SELECT id FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'shop_orders', 'customer_id', 'orphan', count(*) FROM shop_orders o
      WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
  UNION ALL SELECT 'order_items', 'order_id', 'orphan', count(*) FROM order_items i
      WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
  UNION ALL SELECT 'order_items', 'product_id', 'orphan', count(*) FROM order_items i
      WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
) WHERE violations > 0
"""


def _chain_violations_sql() -> str:
    parts = []
    for spec in CHAIN_TABLES:
        for column in spec.not_null:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{column}' AS column_name, "
                         f"'null_value' AS rule, count(*) AS violations FROM {spec.name} "
                         f"WHERE {column} IS NULL")
        parts.append(f"SELECT '{spec.name}', 'id', 'duplicate_key', count(*) FROM "
                     f"(SELECT id FROM {spec.name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)")
        for fk in spec.foreign_keys:
            parts.append(f"SELECT '{spec.name}', '{fk.column}', 'orphan', count(*) FROM {spec.name} t "
                         f"WHERE t.{fk.column} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {fk.parent} p WHERE p.id = t.{fk.column})")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE violations > 0"


CHAIN_VIOLATIONS_SQL = _chain_violations_sql()

LOG_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'id' AS column_name, 'null_value' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations
    FROM change_triggers
  UNION ALL SELECT 'source_table', 'null_value', count(*) FILTER (WHERE source_table IS NULL) FROM change_triggers
  UNION ALL SELECT 'pk_id', 'null_value', count(*) FILTER (WHERE pk_id IS NULL) FROM change_triggers
  UNION ALL SELECT 'op', 'null_value', count(*) FILTER (WHERE op IS NULL) FROM change_triggers
  UNION ALL SELECT 'created_at', 'null_value', count(*) FILTER (WHERE created_at IS NULL) FROM change_triggers
  UNION ALL SELECT 'id', 'duplicate_key', count(*) FROM
      (SELECT id FROM change_triggers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'source_table', 'bad_value', count(*) FILTER (
      WHERE source_table NOT IN ('chain_a', 'chain_b', 'chain_c', 'chain_d', 'chain_e')) FROM change_triggers
  UNION ALL SELECT 'op', 'bad_value', count(*) FILTER (WHERE op NOT IN ('INSERT', 'UPDATE')) FROM change_triggers
) WHERE violations > 0
"""


def _fanout_sql(k: int = 10) -> str:
    parts = [f"SELECT '{t}.{c}' AS edge, {c} AS parent_id, count(*) AS children FROM {t} "
             f"WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in FANOUT_EDGES]
    return (f"SELECT edge, rank::INTEGER AS rank, parent_id, children FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY edge ORDER BY children DESC, parent_id) AS rank FROM ("
            + " UNION ALL ".join(parts) + f")) WHERE rank <= {k}")


TOP_FANOUT_SQL = _fanout_sql()
