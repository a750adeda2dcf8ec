"""Declared schemas and the join trees of the two source models.

Both models are many-to-one join trees with exactly one output row per leaf row,
so one small description (tables, keys, parent edges, value columns) drives the
denormalizing joins, change impact, cascading deletes and constraint checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
PRICE = T.DecimalType(18, 2)
DOUBLE = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.id``."""

    child: str
    column: str
    parent: str

    @property
    def edge(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str = "id"
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# ---------------------------------------------------------------- order model

CUSTOMERS = TableSpec(
    "customers",
    _schema(("id", LONG), ("name", TEXT), ("city", TEXT), ("updated_at", TS_NTZ)),
    not_null=("id",),
)
PRODUCTS = TableSpec(
    "products",
    _schema(("id", LONG), ("name", TEXT), ("category", TEXT), ("updated_at", TS_NTZ)),
    not_null=("id",),
)
SHOP_ORDERS = TableSpec(
    "shop_orders",
    _schema(("id", LONG), ("customer_id", LONG), ("created_at", TS_NTZ), ("updated_at", TS_NTZ)),
    not_null=("id",),
    foreign_keys=(ForeignKey("shop_orders", "customer_id", "customers"),),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(("id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
            ("price", PRICE), ("updated_at", TS_NTZ)),
    not_null=("id",),
    foreign_keys=(ForeignKey("order_items", "order_id", "shop_orders"),
                  ForeignKey("order_items", "product_id", "products")),
)

# The analytics target: one row per order line and sync run, appended by each run.
ORDER_ANALYTICS = TableSpec(
    "order_analytics",
    _schema(("run_id", LONG), ("item_id", LONG), ("order_id", LONG), ("customer_name", TEXT),
            ("city", TEXT), ("product_name", TEXT), ("category", TEXT), ("quantity", LONG),
            ("price", DOUBLE), ("created_at", TS_NTZ), ("synced_at", TS_NTZ)),
    key="item_id",
)
TARGET_COLUMNS = ORDER_ANALYTICS.columns

# Columns the analytics target declares NOT NULL, and the ones stored as
# unsigned 32-bit integers.
TARGET_NOT_NULL = ("order_id", "customer_name", "city", "product_name", "category",
                   "quantity", "price", "created_at")
TARGET_UINT32 = ("order_id", "quantity")
UINT32_MAX = 4_294_967_295

# Defaults the analytics target stores in place of a missing source value.
TARGET_DEFAULTS = {
    "order_id": 0, "customer_name": "", "city": "", "product_name": "", "category": "",
    "quantity": 0, "price": 0.0, "created_at": "1970-01-01 00:00:00",
}

# One row per sync run: when it read the sources, and the mark it saved afterwards.
SYNC_MARKS = TableSpec("sync_marks", _schema(("run_id", LONG), ("run_at", TS_NTZ), ("mark", TS_NTZ)), key="run_id")

ORDER_TABLES = (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS)

# ---------------------------------------------------------------- chain model


@dataclass(frozen=True)
class Level:
    """One level of the chain: its table, its value column, and its parent link."""

    table: str
    value: str
    parent_key: str | None
    view_key: str


CHAIN_LEVELS = (
    Level("chain_a", "name", None, "a_id"),
    Level("chain_b", "value_b", "a_id", "b_id"),
    Level("chain_c", "value_c", "b_id", "c_id"),
    Level("chain_d", "value_d", "c_id", "d_id"),
    Level("chain_e", "value_e", "d_id", "e_id"),
)
CHAIN_NAMES = tuple(level.table for level in CHAIN_LEVELS)


def _chain_spec(level: Level, parent: str | None) -> TableSpec:
    cols = [("id", LONG)]
    if level.parent_key:
        cols.append((level.parent_key, LONG))
    cols += [(level.value, TEXT), ("updated_at", TS)]
    fks = (ForeignKey(level.table, level.parent_key, parent),) if parent else ()
    names = tuple(c for c, _ in cols)
    return TableSpec(level.table, _schema(*cols), not_null=names, foreign_keys=fks)


CHAIN_TABLES = tuple(
    _chain_spec(level, CHAIN_LEVELS[i - 1].table if i else None)
    for i, level in enumerate(CHAIN_LEVELS)
)

# Allowed values of the change log's table name and operation.
LOG_TABLE_NAMES = CHAIN_NAMES
LOG_OPS = ("INSERT", "UPDATE")

CHANGE_TRIGGERS = TableSpec(
    "change_triggers",
    _schema(("id", LONG), ("source_table", TEXT), ("pk_id", LONG), ("op", TEXT),
            ("created_at", TS), ("processed_at", TS), ("error", TEXT)),
    not_null=("id", "source_table", "pk_id", "op", "created_at"),
    allowed={"source_table": LOG_TABLE_NAMES, "op": LOG_OPS},
)
LOG_COLUMNS = CHANGE_TRIGGERS.columns

# The joined chain view: one row per leaf with all four ancestors.
MV_JOINED = TableSpec(
    "mv_joined",
    _schema(("e_id", LONG), ("d_id", LONG), ("c_id", LONG), ("b_id", LONG), ("a_id", LONG),
            ("a_name", TEXT), ("value_b", TEXT), ("value_c", TEXT), ("value_d", TEXT),
            ("value_e", TEXT), ("source_updated_at", TS), ("synced_at", TS)),
    key="e_id",
)
VIEW_COLUMNS = MV_JOINED.columns

ALL_TABLES = {spec.name: spec for spec in
              (*ORDER_TABLES, ORDER_ANALYTICS, SYNC_MARKS, *CHAIN_TABLES, CHANGE_TRIGGERS, MV_JOINED)}
