"""Create and drop the models' tables in a Spark catalog.

Tables are external Parquet tables at ``<location>/<table>``: dropping one
removes only the catalog entry, never the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from viewsmith.model import ALL_TABLES, TableSpec

# Children before parents, so a drop never leaves a child pointing at a dropped parent.
DROP_ORDER = ("order_items", "shop_orders", "products", "customers", "order_analytics",
              "mv_joined", "change_triggers", "chain_e", "chain_d", "chain_c", "chain_b", "chain_a")


def table_ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)


def create_tables(spark: SparkSession, database: str, location: str,
                  names: Iterable[str] | None = None) -> list[str]:
    """Create the database and the named tables (all by default) if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name in names or ALL_TABLES:
        spec = ALL_TABLES[name]
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({table_ddl(spec)}) "
                  f"USING parquet LOCATION '{location.rstrip('/')}/{name}'")
        created.append(name)
    return created


def drop_tables(spark: SparkSession, database: str, names: Iterable[str] | None = None) -> list[str]:
    """Drop the named tables (all by default) if present, children first."""
    wanted = set(names or ALL_TABLES)
    dropped = []
    for name in DROP_ORDER:
        if name in wanted:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            dropped.append(name)
    return dropped
