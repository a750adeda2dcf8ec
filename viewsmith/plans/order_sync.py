"""Jobs that sync the order model into the analytics target (``order_analytics``).

* :func:`sync` is one incremental run: lines whose order, customer, product or
  line changed after the stored mark are denormalized and appended to the target.
  The rows and the advanced mark are published in one commit, so a failed run
  leaves the old mark and the next run starts from it.
* :func:`sync_merge` applies one run's lines to the compacted target by line key
  instead of appending them.
* :func:`compact` and :func:`cluster` rewrite the append-only target.

The mark advances to the latest qualifying ``updated_at`` among the rows read,
not to the wall clock, so no change committed during a run is skipped, and it
stays put when a run finds nothing. ``lookback`` re-reads a margin before the
mark for sources whose commits become visible late; the overlap is removed by
compaction, which keeps the latest run's row for each line.

Functions named after queries run a job over a folder of given tables in a
fresh store and return what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.functions.columns import EPOCH, now_text, run_stamp_ntz
from viewsmith.model import ORDER_ANALYTICS, TARGET_COLUMNS
from viewsmith.operators import orders as ops
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources

log = logging.getLogger(__name__)

# Default run time for replays over a folder of given tables: after every time
# in them, and fixed so that reruns compare equal.
REPLAY_RUN_TS = "2024-05-01 00:00:00"

TARGET = ORDER_ANALYTICS.name
# Rows of a clustered file: some 250 MB of the target's columns.
ROWS_PER_FILE = 1_000_000
# Commit properties holding the sync state.
MARK = "sync_mark"
RUN_ID = "sync_run_id"


class OrderState:
    """The order sources, the analytics target and the sync mark.

    ``given`` is a folder of tables or DataFrames by name. With ``given_target`` the
    target starts from the given ``order_analytics`` and runs append to it; otherwise it
    starts empty.
    """

    def __init__(self, spark: SparkSession, given: str | Mapping[str, DataFrame] | None, store: TableStore,
                 given_target: bool = False):
        self.spark = spark
        self.store = store
        self.sources = Sources(spark, given, store)
        self.given_target = given_target

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        s = self.sources
        return s["shop_orders"], s["customers"], s["order_items"], s["products"]

    def target(self) -> DataFrame:
        if self.given_target:
            return self.sources[TARGET]
        if self.store.has(TARGET):
            return self.store.read(TARGET)
        return self.spark.createDataFrame([], ORDER_ANALYTICS.schema)

    def mark(self) -> str:
        """The stored mark: the latest qualifying time read by the last run that
        wrote rows, kept in that run's commit; the epoch when none is stored."""
        return self.store.latest_property(MARK) or EPOCH

    def write_rows(self, table: str, rows: DataFrame, run_ts: str | None = None) -> int:
        """Insert or update rows of an order-model source table by id.

        Columns the rows lack are filled as the table's defaults would: time
        columns with the write time, others with null. The rows become a new
        version of the table, visible to the next sync. Returns rows written.
        """
        run_ts = run_ts or now_text()
        current = self.sources[table]
        filled = []
        for field_ in current.schema.fields:
            if field_.name in rows.columns:
                filled.append(F.col(field_.name).cast(field_.dataType).alias(field_.name))
            elif field_.name in ("created_at", "updated_at"):
                filled.append(run_stamp_ntz(run_ts).alias(field_.name))
            else:
                filled.append(F.lit(None).cast(field_.dataType).alias(field_.name))
        staged = self.store.write(table, rows.select(*filled), kind="upsert", key="id", skip_empty=True,
                                  base=self.sources.given(table))
        return staged.rows if staged else 0

    def set_mark(self, mark: str) -> None:
        """Move the stored mark, e.g. to sync again from an earlier time."""
        self.store.commit([], properties={MARK: mark})

    def next_run_id(self) -> int:
        last = self.store.latest_property(RUN_ID)
        if last is not None:
            return int(last) + 1
        if self.given_target:
            top = self.target().agg(F.max("run_id")).collect()[0][0]
            return int(top or 0) + 1
        return 1


@dataclass
class SyncRun:
    result: DataFrame | None
    run_id: int
    mark_before: str
    mark_after: str
    rows_written: int


def lines_of_changes(state: OrderState, changed: Callable[[DataFrame], DataFrame],
                      written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Joined lines that the ``changed`` rows of any source table touch. The lines are
    written first, so that the joins which follow read a small file."""
    o, c, i, p = state.tables()
    return ops.lines_for_items(o, c, written(ops.changed_items(o, c, i, p, changed)), p)


def _run_rows(state: OrderState, mark: str, lookback: dt.timedelta | None, run_id: int, run_ts: str,
              written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The run's changed lines in the target's form, with ``_changed_at``. A first run joins
    all lines. Lines found only by looking back count if the target holds them otherwise."""
    read_from = mark
    if lookback:
        read_from = max(EPOCH, str(dt.datetime.fromisoformat(mark) - lookback))
    m = F.lit(read_from).cast("timestamp_ntz")
    if read_from <= EPOCH:
        lines = ops.order_lines(*state.tables())
    else:
        lines = lines_of_changes(state, lambda table: table.where(F.col("updated_at") > m), written)
    rows = ops.to_target(ops.sync_lines(lines, m), F.lit(run_id), run_stamp_ntz(run_ts), keep=("_changed_at",))
    if lookback:
        values = F.struct(*[c for c in TARGET_COLUMNS if c not in ("run_id", "item_id", "synced_at")])
        held = ops.compact_target(state.target()).select("item_id", values.alias("_held"))
        rows = rows.join(held, "item_id", "left").where(
            (F.col("_changed_at") > F.lit(mark).cast("timestamp_ntz")) | ~F.col("_held").eqNullSafe(values))
    return rows


def _run_properties(run_id: int, mark: str, latest: dt.datetime, run_ts: str, rows: int) -> dict:
    """State to commit with a run's rows. The mark never moves back, even if a run that
    looked back found only rows from before it."""
    return {MARK: max(mark, latest.strftime("%Y-%m-%d %H:%M:%S.%f")), RUN_ID: run_id, "sync_run_ts": run_ts,
            "sync_rows": rows}


def sync(state: OrderState, run_ts: str | None = None, run_id: int | None = None,
         lookback: dt.timedelta | None = None) -> SyncRun:
    """One watermark sync run; appends the changed lines to the target.

    The rows and the new mark are committed together. Writes nothing and keeps
    the mark when no line qualifies; on failure nothing is committed and the
    error propagates, so a rerun starts from the old mark.
    """
    run_ts = run_ts or now_text()
    run_id = run_id or state.next_run_id()
    mark = state.mark()
    with state.store.scratch() as written:
        staged = state.store.stage(TARGET, _run_rows(state, mark, lookback, run_id, run_ts, written), kind="append",
                                   columns=TARGET_COLUMNS, metrics={"new_mark": F.max("_changed_at")})
    if staged.rows == 0:
        state.store.discard(staged)
        log.info("sync run %d: nothing changed after %s", run_id, mark)
        return SyncRun(state.spark.createDataFrame([], ORDER_ANALYTICS.schema), run_id, mark, mark, 0)
    props = _run_properties(run_id, mark, staged.metrics["new_mark"], run_ts, staged.rows)
    state.store.commit([staged], properties=props)
    log.info("sync run %d wrote %d rows; mark %s -> %s", run_id, staged.rows, mark, props[MARK])
    return SyncRun(state.store.read_staged(staged), run_id, mark, props[MARK], staged.rows)


def sync_merge(state: OrderState, run_ts: str | None = None, run_id: int | None = None,
               lookback: dt.timedelta | None = None) -> SyncRun:
    """One sync run applied by key: the run's lines replace the target's rows for
    the same lines (all columns, unconditionally), new lines are added, and the
    rest of the compacted target is kept, including lines deleted at the source.

    The merged target is written as a new snapshot with one row per line, and
    committed together with the mark. If no line changed nothing is written, and
    the result is the target as it is, compacted.
    """
    run_ts = run_ts or now_text()
    run_id = run_id or state.next_run_id()
    mark = state.mark()
    with state.store.scratch() as written:
        delta = state.store.stage("sync_deltas", _run_rows(state, mark, lookback, run_id, run_ts, written),
                                  kind="append", columns=TARGET_COLUMNS, metrics={"new_mark": F.max("_changed_at")})
    if delta.rows == 0:
        state.store.discard(delta)
        return SyncRun(ops.compact_target(state.target()), run_id, mark, mark, 0)
    props = _run_properties(run_id, mark, delta.metrics["new_mark"], run_ts, delta.rows)
    delta_rows = state.store.read_staged(delta)
    merged = ops.keyed_upsert(ops.compact_target(state.target()), delta_rows, "item_id")
    snapshot = state.store.stage(TARGET, merged, kind="snapshot")
    state.store.commit([snapshot, delta], properties=props)
    return SyncRun(state.store.read_staged(snapshot), run_id, mark, props[MARK], delta.rows)


def resync(state: OrderState, run_ts: str | None = None) -> SyncRun:
    """Deliver again every line with a source change that a run in ``sync_marks`` skipped:
    one later than its read and not later than the mark it saved. Appends to the target
    as the run after the last one, and leaves the mark alone."""
    marks = state.sources["sync_marks"]
    run_id = (marks.agg(F.max("run_id")).first()[0] or 0) + 1
    mark = state.mark()

    def changed(table: DataFrame) -> DataFrame:
        return table.join(ops.skipped_times(table, marks), "updated_at", "left_semi")

    with state.store.scratch() as written:
        rows = ops.to_target(lines_of_changes(state, changed, written), F.lit(run_id),
                             run_stamp_ntz(run_ts or now_text()))
        staged = state.store.write(TARGET, rows, kind="append", skip_empty=True)
    if staged is None:
        return SyncRun(state.spark.createDataFrame([], ORDER_ANALYTICS.schema), run_id, mark, mark, 0)
    return SyncRun(state.store.read_staged(staged), run_id, mark, mark, staged.rows)


def compact(state: OrderState) -> DataFrame:
    """Replace the target by its latest row per line, as one new snapshot."""
    staged = state.store.stage(TARGET, ops.compact_target(state.target()), kind="snapshot")
    state.store.commit([staged])
    return state.store.read_staged(staged)


def cluster(state: OrderState, partitions: int | None = None) -> DataFrame:
    """Rewrite the target sorted by (order_id, created_at), one key range per file.

    Range partitioning gives each task a key range that no other task has, and
    each task sorts its rows, so every file covers a range overlapping no other
    file and readers can skip files on min/max statistics. Rows are unchanged.
    """
    n = partitions or -(-state.target().count() // ROWS_PER_FILE) or 1
    keys = ["order_id", "created_at"]
    ordered = state.target().repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    staged = state.store.write(TARGET, ordered, kind="snapshot")
    return state.store.read_staged(staged)


# ---------------------------------------------------------------- queries over a folder

def _given(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def order_denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolvable order line with its order, customer and product."""
    s = _given(spark, folder)
    return ops.order_denormalize(s["shop_orders"], s["customers"], s["order_items"], s["products"])


def watermark_sync(spark: SparkSession, folder: str, store: TableStore | None = None,
                   run_ts: str | None = REPLAY_RUN_TS, run_id: int | None = None) -> DataFrame:
    """One sync run from the tables in ``folder``; returns the rows it appended.

    A fresh store has no mark, so this first run is a full load into an empty
    target (run 1).
    """
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "watermark_sync"))
    return sync(state, run_ts, run_id).result


# A mark inside the given data, for replaying an incremental run.
REPLAY_MARK = "2024-04-20 00:00:00"


def incremental_sync(spark: SparkSession, folder: str, store: TableStore | None = None,
                     mark: str = REPLAY_MARK, run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """One sync run that starts from a stored ``mark`` (an earlier run's), over
    the tables in ``folder``; returns the rows it appended."""
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "incremental_sync"))
    state.set_mark(mark)
    return sync(state, run_ts).result


def sync_upsert(spark: SparkSession, folder: str, store: TableStore | None = None,
                run_ts: str | None = REPLAY_RUN_TS, run_id: int | None = None) -> DataFrame:
    """Merge one sync run into the folder's analytics target by line key; returns
    the merged target. The run id follows the target's highest run."""
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "sync_upsert"), given_target=True)
    return sync_merge(state, run_ts, run_id).result


def compact_analytics(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The folder's analytics target collapsed to its latest row per line."""
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "compact_analytics"), given_target=True)
    return compact(state)


def compact_analytics_reference_key(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics target collapsed on (order_id, created_at), keeping the row of
    the highest run and then the highest line id. Lines of one order share the
    key, so only one line per order survives; that is what this key does."""
    target = _given(spark, folder)["order_analytics"]
    return ops.latest_per_key(target, ["order_id", "created_at"], ["run_id", "item_id"]).select(*TARGET_COLUMNS)


def cluster_analytics(spark: SparkSession, folder: str, store: TableStore | None = None,
                      partitions: int | None = None) -> DataFrame:
    """The folder's analytics target rewritten in (order_id, created_at) order."""
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "cluster_analytics"), given_target=True)
    return cluster(state, partitions)


def target_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalized lines with values the analytics target cannot store."""
    return ops.target_type_violations(order_denormalize(spark, folder))


def unjoined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that never reach the target, with the reason, and orders without lines."""
    s = _given(spark, folder)
    return ops.unjoined_orders(s["shop_orders"], s["customers"], s["order_items"], s["products"])


def analytics_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Lines missing from, extra in, or stale in the compacted analytics target."""
    s = _given(spark, folder)
    lines = ops.order_lines(s["shop_orders"], s["customers"], s["order_items"], s["products"])
    current = ops.to_target(lines, F.lit(0), F.lit(None).cast("timestamp_ntz"))
    return ops.analytics_drift(current, ops.compact_target(s["order_analytics"]))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of the folder's analytics target by month, city and category, each line counted once."""
    return ops.sales_report(ops.compact_target(_given(spark, folder)["order_analytics"]))


def sync_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync run of the analytics target: rows, distinct lines and repeats."""
    return ops.sync_run_counts(_given(spark, folder)["order_analytics"])


def sync_delta_by_source(spark: SparkSession, folder: str, mark: str = EPOCH) -> DataFrame:
    """How many lines a sync from ``mark`` would emit, per triggering source."""
    s = _given(spark, folder)
    m = F.lit(mark).cast("timestamp_ntz")
    lines = ops.order_lines(s["shop_orders"], s["customers"], s["order_items"], s["products"])
    return ops.sync_delta_by_source(ops.sync_lines(lines, m), m)


def resync_skipped(spark: SparkSession, folder: str, store: TableStore | None = None,
                   run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """The lines whose changes the folder's sync runs skipped, delivered again."""
    return resync(OrderState(spark, folder, store or TableStore.fresh(spark, "resync_skipped")), run_ts).result


def sync_mark_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync run: its marks, the rows it delivered, and how far back its skipped changes reach."""
    s = _given(spark, folder)
    times = s["shop_orders"].select("updated_at")
    for name in ("customers", "order_items", "products"):
        times = times.unionByName(s[name].select("updated_at"))
    return ops.sync_mark_history(s["sync_marks"], s[TARGET], times)


def line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order line that the analytics target saw."""
    return ops.line_history(_given(spark, folder)[TARGET])


# ---------------------------------------------------------------- results stated in plain SQL

_LINES_FROM = """
FROM order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN customers c ON c.id = o.customer_id
JOIN products p ON p.id = i.product_id
"""

DENORMALIZED_LINES_SQL = f"""
SELECT i.id AS item_id, o.id AS order_id, c.id AS customer_id, p.id AS product_id,
       c.name AS customer_name, c.city, p.name AS product_name, p.category,
       i.quantity, i.price, o.created_at,
       greatest(o.updated_at, c.updated_at, p.updated_at, i.updated_at) AS updated_at
{_LINES_FROM}
"""

_TARGET_SELECT = """
SELECT {run_id}::BIGINT AS run_id, i.id AS item_id, o.id AS order_id, c.name AS customer_name, c.city,
       p.name AS product_name, p.category, i.quantity::BIGINT AS quantity, i.price::DOUBLE AS price,
       date_trunc('second', o.created_at) AS created_at, TIMESTAMP '{run_ts}' AS synced_at
"""

_CHANGED_AFTER = """
WHERE o.updated_at > TIMESTAMP '{mark}' OR c.updated_at > TIMESTAMP '{mark}'
   OR p.updated_at > TIMESTAMP '{mark}' OR i.updated_at > TIMESTAMP '{mark}'
"""

FIRST_SYNC_ROWS_SQL = (_TARGET_SELECT.format(run_id=1, run_ts=REPLAY_RUN_TS) + _LINES_FROM
                       + _CHANGED_AFTER.format(mark=EPOCH))

INCREMENTAL_SYNC_ROWS_SQL = (_TARGET_SELECT.format(run_id=1, run_ts=REPLAY_RUN_TS) + _LINES_FROM
                             + _CHANGED_AFTER.format(mark=REPLAY_MARK))

MERGED_TARGET_SQL = f"""
WITH delta AS ({_TARGET_SELECT.format(run_id="(SELECT max(run_id) + 1 FROM order_analytics)",
                                      run_ts=REPLAY_RUN_TS)} {_LINES_FROM} {_CHANGED_AFTER.format(mark=EPOCH)}),
latest AS (SELECT * FROM order_analytics
           QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC) = 1)
SELECT * FROM latest WHERE item_id NOT IN (SELECT item_id FROM delta)
UNION ALL SELECT * FROM delta
"""

COMPACTED_TARGET_SQL = """
SELECT * FROM order_analytics
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC) = 1
"""

SALES_REPORT_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS month, city, category, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS quantity, sum(quantity * price) AS revenue
FROM ({COMPACTED_TARGET_SQL}) GROUP BY ROLLUP (date_trunc('month', created_at)::DATE, city, category)
HAVING count(*) > 0
"""

COMPACTED_ON_REFERENCE_KEY_SQL = """
SELECT * FROM order_analytics
QUALIFY row_number() OVER (PARTITION BY order_id, created_at ORDER BY run_id DESC, item_id DESC) = 1
"""

CLUSTERED_TARGET_SQL = "SELECT * FROM order_analytics"

TYPE_VIOLATIONS_SQL = f"""
WITH l AS ({DENORMALIZED_LINES_SQL})
SELECT item_id, 'order_id' AS column_name,
       CASE WHEN order_id IS NULL THEN 'null' ELSE 'range' END AS rule
FROM l WHERE order_id IS NULL OR order_id < 0 OR order_id > 4294967295
UNION ALL SELECT item_id, 'customer_name', 'null' FROM l WHERE customer_name IS NULL
UNION ALL SELECT item_id, 'city', 'null' FROM l WHERE city IS NULL
UNION ALL SELECT item_id, 'product_name', 'null' FROM l WHERE product_name IS NULL
UNION ALL SELECT item_id, 'category', 'null' FROM l WHERE category IS NULL
UNION ALL SELECT item_id, 'quantity', CASE WHEN quantity IS NULL THEN 'null' ELSE 'range' END
          FROM l WHERE quantity IS NULL OR quantity < 0 OR quantity > 4294967295
UNION ALL SELECT item_id, 'price', 'null' FROM l WHERE price IS NULL
UNION ALL SELECT item_id, 'created_at', 'null' FROM l WHERE created_at IS NULL
"""

UNJOINED_SQL = """
SELECT 'order_items' AS table_name, i.id,
       CASE WHEN i.order_id IS NULL THEN 'null_order'
            WHEN o.id IS NULL THEN 'missing_order'
            WHEN o.customer_id IS NULL THEN 'null_customer'
            WHEN c.id IS NULL THEN 'missing_customer'
            WHEN i.product_id IS NULL THEN 'null_product'
            ELSE 'missing_product' END AS reason
FROM order_items i
LEFT JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN products p ON p.id = i.product_id
WHERE o.id IS NULL OR c.id IS NULL OR p.id IS NULL
UNION ALL
SELECT 'shop_orders', o.id, 'no_items' FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
"""

DRIFT_SQL = f"""
WITH cur AS (
  SELECT i.id AS item_id, coalesce(o.id, 0) AS order_id, coalesce(c.name, '') AS customer_name,
         coalesce(c.city, '') AS city, coalesce(p.name, '') AS product_name,
         coalesce(p.category, '') AS category, coalesce(i.quantity::BIGINT, 0) AS quantity,
         coalesce(i.price::DOUBLE, 0.0) AS price,
         coalesce(date_trunc('second', o.created_at), TIMESTAMP '1970-01-01 00:00:00') AS created_at
  {_LINES_FROM}),
tgt AS ({COMPACTED_TARGET_SQL})
SELECT coalesce(cur.item_id, tgt.item_id) AS item_id,
       CASE WHEN tgt.item_id IS NULL THEN 'missing' WHEN cur.item_id IS NULL THEN 'extra'
            ELSE 'stale' END AS status
FROM cur FULL OUTER JOIN tgt ON cur.item_id = tgt.item_id
WHERE tgt.item_id IS NULL OR cur.item_id IS NULL
   OR cur.order_id IS DISTINCT FROM tgt.order_id OR cur.customer_name IS DISTINCT FROM tgt.customer_name
   OR cur.city IS DISTINCT FROM tgt.city OR cur.product_name IS DISTINCT FROM tgt.product_name
   OR cur.category IS DISTINCT FROM tgt.category OR cur.quantity IS DISTINCT FROM tgt.quantity
   OR cur.price IS DISTINCT FROM tgt.price OR cur.created_at IS DISTINCT FROM tgt.created_at
"""

RUN_COUNTS_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT item_id) AS items,
       count(*) - count(DISTINCT item_id) AS repeats,
       min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM order_analytics GROUP BY run_id
"""

DELTA_BY_SOURCE_SQL = f"""
WITH d AS (SELECT o.updated_at AS uo, c.updated_at AS uc, p.updated_at AS up, i.updated_at AS ui
           {_LINES_FROM} {_CHANGED_AFTER.format(mark=EPOCH)})
SELECT 'shop_orders' AS source_table, count(*) FILTER (WHERE uo > TIMESTAMP '{EPOCH}') AS rows FROM d
UNION ALL SELECT 'customers', count(*) FILTER (WHERE uc > TIMESTAMP '{EPOCH}') FROM d
UNION ALL SELECT 'products', count(*) FILTER (WHERE up > TIMESTAMP '{EPOCH}') FROM d
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE ui > TIMESTAMP '{EPOCH}') FROM d
UNION ALL SELECT 'any', count(*) FROM d
"""

_SKIPPED = "EXISTS (SELECT 1 FROM sync_marks m WHERE {t}.updated_at > m.run_at AND {t}.updated_at <= m.mark)"

RESYNCED_ROWS_SQL = (
    _TARGET_SELECT.format(run_id="(SELECT max(run_id) + 1 FROM sync_marks)", run_ts=REPLAY_RUN_TS) + _LINES_FROM
    + "WHERE " + " OR ".join(_SKIPPED.format(t=t) for t in "ocip"))

MARK_HISTORY_SQL = f"""
WITH times AS (SELECT updated_at AS t FROM shop_orders UNION SELECT updated_at FROM customers
               UNION SELECT updated_at FROM order_items UNION SELECT updated_at FROM products)
SELECT run_id, run_at,
       coalesce((SELECT max_by(e.mark, e.run_id) FROM sync_marks e WHERE e.run_id < m.run_id AND e.mark IS NOT NULL),
                TIMESTAMP '{EPOCH}') AS from_mark,
       mark, (SELECT count(*) FROM order_analytics a WHERE a.run_id = m.run_id) AS rows,
       coalesce((SELECT epoch_us(m.mark) - epoch_us(min(t)) FROM times WHERE t > m.run_at AND t <= m.mark), 0) / 1e6
           AS largest_gap
FROM sync_marks m
"""

LINE_HISTORY_SQL = """
WITH one AS (SELECT DISTINCT * FROM order_analytics),
told AS (SELECT *, (order_id, customer_name, city, product_name, category, quantity, price, created_at) AS v FROM one),
marked AS (SELECT *, CASE WHEN v IS DISTINCT FROM lag(v) OVER w OR lag(run_id) OVER w IS NULL THEN 1 ELSE 0 END AS new
           FROM told WINDOW w AS (PARTITION BY item_id ORDER BY run_id)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY item_id ORDER BY run_id) AS version FROM marked),
versions AS (SELECT item_id, min(run_id) AS first_run, max(run_id) AS last_run, min_by(synced_at, run_id) AS valid_from,
                    any_value(v) AS v FROM numbered GROUP BY item_id, version)
SELECT item_id, first_run, last_run, valid_from,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY first_run) AS valid_to,
       v[1] AS order_id, v[2] AS customer_name, v[3] AS city, v[4] AS product_name, v[5] AS category,
       v[6] AS quantity, v[7] AS price, v[8] AS created_at
FROM versions
"""
