"""Shared test helpers: hand-built tables and comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

from viewsmith.model import ALL_TABLES

TABLES = ["customers", "products", "shop_orders", "order_items", "order_analytics", "chain_a",
          "chain_b", "chain_c", "chain_d", "chain_e", "change_triggers", "mv_joined", "sync_marks"]


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-built rows as ``<folder>/<table>.parquet`` with declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, ALL_TABLES[name].schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def duck(folder: str, names=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if abs(v) > 1e6:  # sums of doubles differ in the last digits with the order of rows
            v = float(f"{v:.12g}")
        return int(v) if v.is_integer() else round(v, 6)
    if hasattr(v, "item"):
        return _plain(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_plain(v) for v in r) for r in records), key=repr)


def spark_rows(df, drop=()) -> list[tuple]:
    df = df.drop(*drop)
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(con, sql: str, drop=()) -> list[tuple]:
    rel = con.sql(sql)
    keep = [c for c in rel.columns if c not in drop]
    return rows_of(con.sql(f"SELECT {', '.join(keep)} FROM ({sql})").fetchall())


def assert_same(df, con, sql: str, drop=()):
    got = spark_rows(df, drop)
    want = sql_rows(con, sql, drop)
    assert [c for c in df.columns if c not in drop] == [c for c in con.sql(sql).columns if c not in drop]
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
