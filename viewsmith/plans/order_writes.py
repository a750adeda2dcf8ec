"""Writes to the order tables that respect their declared keys and references.

Parquet accepts any row, so a batch of writes is judged first: each step of the batch
against the tables as the steps before it left them, all rows of a step at once. What
breaks a rule goes to quarantine with its reason; the rest is published together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsmith.model import ORDER_TABLES
from viewsmith.operators.orders import keyed_upsert
from viewsmith.plans.order_sync import OrderState

SPECS = {spec.name: spec for spec in ORDER_TABLES}
OUTCOMES = "write_outcomes"
REFUSED = "refused_writes"


@dataclass(frozen=True)
class Write:
    """``op`` is ``delete`` (``rows`` need only an ``id``) or ``insert`` (whole rows). Ids are
    unique within a step."""

    op: str
    table: str
    rows: DataFrame


def _found(rows: DataFrame, column: str, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``: whether ``column`` is among the distinct ``keys``."""
    keys = keys.toDF(column).where(F.col(column).isNotNull()).distinct().withColumn(mark, F.lit(True))
    return rows.join(keys, column, "left").withColumn(mark, F.col(mark).isNotNull())


def judged(write: Write, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of a write with its ``outcome``: ``applied``, or the first rule that it breaks."""
    rows = write.rows
    if write.op == "delete":
        named = [tables[key.child].select(key.column) for spec in ORDER_TABLES for key in spec.foreign_keys
                 if key.parent == write.table]
        if not named:
            return rows.withColumn("outcome", F.lit("applied"))
        named = reduce(DataFrame.union, named)
        return _found(rows, "id", named, "_named").withColumn(
            "outcome", F.when(F.col("_named"), "still_referenced").otherwise("applied")).drop("_named")
    rows = _found(rows, "id", tables[write.table].select("id"), "_taken")
    outcome, marks = F.when(F.col("_taken"), "duplicate_key"), ["_taken"]
    for key in SPECS[write.table].foreign_keys:
        marks.append(f"_{key.column}_found")
        rows = _found(rows, key.column, tables[key.parent].select("id"), marks[-1])
        outcome = outcome.when(F.col(key.column).isNotNull() & ~F.col(marks[-1]), f"missing_{key.column.removesuffix('_id')}")
    return rows.withColumn("outcome", outcome.otherwise("applied")).drop(*marks)


def apply_writes(state: OrderState, writes: Iterable[Write]) -> DataFrame:
    """Apply a batch of writes in order; returns ``(op, table_name, id, outcome)``, one row each.

    All tables change in one commit, together with the outcomes and the refused rows (as
    JSON, with their reason), so a failure leaves everything as it was.
    """
    store = state.store
    tables = {name: state.sources[name] for name in SPECS}
    added: dict[str, DataFrame] = {}
    gone: dict[str, DataFrame] = {}
    outcomes, refused = [], []
    with store.scratch() as written:
        for write in writes:
            rows = written(judged(write, tables))
            outcomes.append(rows.select(F.lit(write.op).alias("op"), F.lit(write.table).alias("table_name"), "id", "outcome"))
            refused.append(outcomes[-1].withColumn("row", F.lit(None).cast("string")) if write.op == "delete" else rows.select(
                F.lit(write.op).alias("op"), F.lit(write.table).alias("table_name"), "id", "outcome",
                F.to_json(F.struct(*write.rows.columns)).alias("row")))
            table, applied = tables[write.table], rows.where("outcome = 'applied'").drop("outcome")
            if write.op == "delete":
                ids = applied.select("id")
                tables[write.table] = table.join(ids, "id", "left_anti").select(*table.columns)
                if write.table in added:
                    added[write.table] = added[write.table].join(ids, "id", "left_anti").select(*table.columns)
                gone[write.table] = ids if write.table not in gone else gone[write.table].unionByName(ids)
            else:
                applied = applied.select(*table.columns)
                tables[write.table] = table.unionByName(applied)
                added[write.table] = (applied if write.table not in added else
                                      keyed_upsert(added[write.table], applied, "id"))
        report = store.stage(OUTCOMES, reduce(DataFrame.unionByName, outcomes), kind="append")
        publish = [report, store.stage(REFUSED, reduce(DataFrame.unionByName, refused).where("outcome <> 'applied'"),
                                       kind="append")]
        for name in {*added, *gone}:
            empty = tables[name].limit(0)
            publish.append(store.stage(name, added.get(name, empty), kind="upsert", key="id",
                                       gone=gone.get(name), base=state.sources.given(name)))
        store.commit(publish)
    return store.read_staged(report)
