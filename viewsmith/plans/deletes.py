"""Carrying deletes from the sources into the analytics target and the joined view.

Neither incremental job learns of deletes: a sync finds lines by their change times and a
refresh recomputes leaves that exist. So their targets keep rows whose line, leaf or any
joined parent is gone. :func:`propagate` finds and removes exactly these, without a
rebuild and without touching rows that are merely out of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.operators.chain import chain_denormalize
from viewsmith.operators.deletes import obsolete_keys
from viewsmith.operators.orders import order_lines
from viewsmith.plans.chain_view import REBUILT_VIEW_SQL, VIEW, ChainState
from viewsmith.plans.order_sync import DENORMALIZED_LINES_SQL, TARGET, OrderState
from viewsmith.sources.store import Staged, TableStore

REMOVED = "removed_keys"


def _remove(store: TableStore, table: str, key: str, stored: DataFrame, base: DataFrame | None,
            current: DataFrame) -> tuple[list[Staged], Staged]:
    """Stage ``table`` without the keys that ``current`` lacks, and a report of these keys."""
    with store.scratch() as written:
        held = written(stored.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("rows")))
        gone = obsolete_keys(held, written(current.select(F.col(key).alias("id"))))
        report = store.stage(REMOVED, gone.select(F.lit(table).alias("target"), "id", "rows"), kind="append",
                             metrics={"removed": F.sum("rows")})
    if not report.rows:
        return [], report
    keys = store.read_staged(report).select(F.col("id").alias(key))
    return [store.stage(table, keys, kind="delete", key=key, base=base)], report


def propagate(chain: ChainState, orders: OrderState) -> tuple[DataFrame, dict[str, int]]:
    """Remove every row of both targets whose key the sources no longer yield.

    Returns ``(target, id, rows)``, one row per removed key, and the rows removed per
    target. A target is published once it is complete, and one that loses nothing is not
    written. The change log is neither read nor changed.
    """
    reports, removed = [], {}
    a, b, c, d, e = chain.chain()
    lines, leaves = order_lines(*orders.tables()), chain_denormalize(a, b, c, d, e, F.lit(None))
    for state, table, key, stored, base, current in (
            (orders, TARGET, "item_id", orders.target(), orders.sources.given(TARGET) if orders.given_target else None,
             lines),
            (chain, VIEW, "e_id", chain.view(), chain.sources.given(VIEW) if chain.given_view else None, leaves)):
        publish, report = _remove(state.store, table, key, stored, base, current)
        removed[table] = int(report.metrics["removed"] or 0)
        reports.append(state.store.read_staged(report))
        if publish:
            state.store.commit([*publish, report])
    return reports[0].unionByName(reports[1]), removed


def propagate_deletes(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Remove obsolete rows from the folder's analytics target and view; returns the removed keys."""
    store = store or TableStore.fresh(spark, "propagate_deletes")
    return propagate(ChainState(spark, folder, store, given_view=True),
                     OrderState(spark, folder, store, given_target=True))[0]


OBSOLETE_KEYS_SQL = f"""
SELECT 'order_analytics' AS target, item_id AS id, count(*) AS rows FROM order_analytics
WHERE item_id NOT IN (SELECT item_id FROM ({DENORMALIZED_LINES_SQL})) GROUP BY item_id
UNION ALL
SELECT 'mv_joined', e_id, count(*) FROM mv_joined
WHERE e_id NOT IN (SELECT e_id FROM ({REBUILT_VIEW_SQL})) GROUP BY e_id
"""
