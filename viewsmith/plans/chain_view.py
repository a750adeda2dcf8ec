"""Jobs that build and maintain the chain model's joined view (``mv_joined``).

* :func:`rebuild` replaces the whole view with a fresh join, as one snapshot.
* :func:`refresh` claims the oldest pending change entries, recomputes only the
  view rows they impact, and upserts those rows together with the entries'
  acknowledgement in one commit. :func:`drain` does so for all batches that are waiting.
* :func:`catch_up` refreshes or rebuilds, whichever is cheaper.
* :func:`repair` changes only the rows that differ from the current sources.
* :func:`compact` folds acknowledgements into the log.

The functions named after queries (``rebuild_view``, ``refresh_view``, ...) run a
job over a folder of given tables in a fresh store and return what it wrote,
read back. Their ``run_ts`` defaults to a fixed time so that reruns over the
same folder give identical rows; production callers pass ``run_ts=None`` for the
wall clock.

Each query's ``*_SQL`` constant states its result in plain SQL over the tables
by name; the tests compare the Spark job with it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.functions.columns import now_text, run_stamp_utc, sql_with_naive_times
from viewsmith.model import CHAIN_LEVELS, CHAIN_NAMES, MV_JOINED, VIEW_COLUMNS
from viewsmith.operators import changelog as clog
from viewsmith.operators import chain as ops
from viewsmith.operators.chain import chain_denormalize, impacted_leaves, view_drift
from viewsmith.operators.orders import keyed_upsert
from viewsmith.operators.ordering import assign_sequence
from viewsmith.session import default_partitions
from viewsmith.sources.store import Staged, TableStore
from viewsmith.sources.tables import Sources

log = logging.getLogger(__name__)

# Default run time for replays over a folder of given tables: after every time
# in them, and fixed so that reruns compare equal.
REPLAY_RUN_TS = "2024-05-01 00:00:00"
DEFAULT_BATCH_SIZE = 1000

VIEW = MV_JOINED.name
LOG = "change_triggers"
LOG_ACKS = "log_acks"


class ChainState:
    """The chain tables, the change log and the view, as one unit of work.

    ``given`` is a folder of tables or DataFrames by name; the store holds what the jobs
    changed since. The view starts empty, or from the given one with ``given_view``.
    """

    def __init__(self, spark: SparkSession, given: str | Mapping[str, DataFrame] | None, store: TableStore,
                 given_view: bool = False):
        self.spark = spark
        self.store = store
        self.sources = Sources(spark, given, store)
        self.given_view = given_view

    def table(self, name: str) -> DataFrame:
        return self.sources.table(name)

    def chain(self) -> tuple[DataFrame, ...]:
        return tuple(self.table(name) for name in CHAIN_NAMES)

    def acks(self) -> DataFrame | None:
        return self.store.read(LOG_ACKS) if self.store.has(LOG_ACKS) else None

    def log(self) -> DataFrame:
        return clog.apply_acks(self.table(LOG), self.acks())

    def pending(self) -> DataFrame:
        return clog.pending_entries(self.table(LOG), self.acks())

    def view(self) -> DataFrame:
        return self.table(VIEW) if self.given_view else self.store.read(VIEW, schema=MV_JOINED.schema)

    def stage_view_rows(self, rows: DataFrame) -> Staged:
        """Stage view rows that replace those of the same leaves."""
        return self.store.stage(VIEW, rows, kind="upsert", key="e_id",
                                base=self.sources.given(VIEW) if self.given_view else None)


@dataclass
class Run:
    """What a job did: its result rows and its counts."""

    result: DataFrame
    entries: int = 0
    rows_written: int = 0
    details: dict = field(default_factory=dict)


def view_rows(state: ChainState, run_ts: str) -> DataFrame:
    """All view rows, from the current sources."""
    return chain_denormalize(*state.chain(), run_stamp_utc(run_ts))


def impacted_leaf_rows(state: ChainState, entries: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``chain_e`` rows whose view rows the entries force to be recomputed.

    Every step down the tree is a semi-join against a key set written just before it.
    Spark sizes a written set from its files, so a small one is broadcast and no chain
    table is shuffled whole for a small batch; large ones join by shuffle.
    """
    _, b, c, d, e = state.chain()
    named = written(entries.select("source_table", "pk_id").distinct())

    def named_for(table: str) -> DataFrame:
        return named.where(F.col("source_table") == F.lit(table)).select(F.col("pk_id").alias("id"))

    keys = named_for("chain_a")
    for table, child, parent_key in (("chain_b", b, "a_id"), ("chain_c", c, "b_id"), ("chain_d", d, "c_id")):
        below = child.join(keys.withColumnRenamed("id", parent_key), parent_key, "left_semi").select("id")
        keys = written(below.unionByName(named_for(table)))
    leaves = (e.join(keys.withColumnRenamed("id", "d_id"), "d_id", "left_semi")
              .unionByName(e.join(named_for("chain_e"), "id", "left_semi")))
    return written(leaves.dropDuplicates(["id"]))


def view_rows_of(state: ChainState, leaves: DataFrame, run_ts: str,
                 written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """View rows of the given ``chain_e`` rows, joined only to the ancestors they need."""
    a, b, c, d, _ = state.chain()
    rows = [leaves]
    for parent, key in ((d, "d_id"), (c, "c_id"), (b, "b_id")):
        rows.append(written(parent.join(rows[-1].select(F.col(key).alias("id")), "id", "left_semi")))
    roots = a.join(rows[-1].select(F.col("a_id").alias("id")), "id", "left_semi")
    return chain_denormalize(roots, *reversed(rows), run_stamp_utc(run_ts))


# ---------------------------------------------------------------- jobs

def rebuild(state: ChainState, run_ts: str | None = None) -> Run:
    """Replace the whole view with the join of the current sources.

    The new rows are written to fresh files and published by one commit, so
    readers see the old view until the new one is complete. Leaves that no
    longer join disappear. The change log is neither read nor changed.
    """
    staged = state.store.write(VIEW, view_rows(state, run_ts or now_text()))
    log.info("rebuild wrote %d view rows", staged.rows)
    return Run(state.store.read_staged(staged), rows_written=staged.rows)


def apply_entries(state: ChainState, entries: DataFrame, run_ts: str | None = None,
                  batch: tuple[str, int] | None = None, rebuild_share: float | None = None) -> Run:
    """Recompute the view rows that ``entries`` (one row per id) impact, and acknowledge them.

    The entries are written once, as the acknowledgements they will become, and all else
    is computed from that file. View rows and acknowledgements are published by a single
    commit: if anything fails, the entries stay pending and the view unchanged. If the
    entries impact at least ``rebuild_share`` of the leaves, the view is rebuilt instead.
    """
    run_ts = run_ts or now_text()
    store = state.store
    acks = store.stage(LOG_ACKS, entries.select("id", "source_table", "pk_id",
                                                run_stamp_utc(run_ts).alias("processed_at")), kind="append")
    if acks.rows == 0:
        store.discard(acks)
        return Run(state.spark.createDataFrame([], MV_JOINED.schema))
    with store.scratch() as written:
        leaves = impacted_leaf_rows(state, store.read_staged(acks), written)
        if rebuild_share is not None and leaves.count() >= rebuild_share * state.table("chain_e").count():
            rows = store.stage(VIEW, view_rows(state, run_ts))
        else:
            rows = state.stage_view_rows(view_rows_of(state, leaves, run_ts, written))
    store.commit([rows, acks] if rows.rows or rows.kind == "snapshot" else [acks], batch)
    log.info("processed %d entries, wrote %d view rows (%s)", acks.rows, rows.rows, rows.kind)
    return Run(store.read_staged(rows), acks.rows, rows.rows, {"rebuilt": rows.kind == "snapshot", "written": rows})


def refresh(state: ChainState, batch_size: int = DEFAULT_BATCH_SIZE, run_ts: str | None = None) -> Run:
    """One incremental step over the ``batch_size`` oldest pending entries."""
    return apply_entries(state, clog.next_change_batch(state.pending(), batch_size), run_ts)


def impacted_leaves_by_batch(state: ChainState, entries: DataFrame,
                             written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(batch, id)`` for each leaf that the entries of a ``batch`` impact, for all batches at once."""
    _, *tables = state.chain()
    named = written(entries.select("batch", "source_table", "pk_id").distinct())

    def named_for(table: str) -> DataFrame:
        return named.where(F.col("source_table") == F.lit(table)).select("batch", F.col("pk_id").alias("id"))

    keys = named_for(CHAIN_LEVELS[0].table)
    for level, table in zip(CHAIN_LEVELS[1:], tables):
        own = named_for(level.table)
        if level is CHAIN_LEVELS[-1]:  # an entry may name a leaf that does not exist
            own = own.join(table.select("id"), "id", "left_semi").select("batch", "id")
        below = table.join(keys.withColumnRenamed("id", level.parent_key), level.parent_key).select("batch", "id")
        keys = written(below.unionByName(own).distinct())
    return keys


def drain(state: ChainState, batch_size: int = DEFAULT_BATCH_SIZE, run_ts: str | None = None) -> Run:
    """Process pending entries in batches by ascending id until none is pending, including
    entries that arrive meanwhile. ``details["batches"]`` holds (entries processed, view
    rows written) per batch.

    The log and the chain tables are read once for all batches that are waiting, not once
    for each. Their rows and acknowledgements are published together.
    """
    store, batches, result = state.store, [], None
    while True:
        state.sources.refresh()
        stamp = run_ts or now_text()
        pending = clog.dedup_log(state.pending())
        numbered = assign_sequence(pending.select("id", "source_table", "pk_id"), ["id"], F.lit(0), "place",
                                   default_partitions(state.spark))
        with store.scratch() as written:
            entries = written(numbered.withColumn("batch", F.floor(F.col("place") / batch_size)))
            acks = store.stage(LOG_ACKS, entries.select("id", "source_table", "pk_id",
                                                        run_stamp_utc(stamp).alias("processed_at")), kind="append")
            if acks.rows == 0:
                store.discard(acks)
                break
            reached = impacted_leaves_by_batch(state, entries, written)
            leaves = written(state.table("chain_e").join(reached, "id", "left_semi"))
            rows = state.stage_view_rows(view_rows_of(state, leaves, stamp, written))
            new = store.read_staged(rows)
            counts = dict(reached.join(new.select(F.col("e_id").alias("id")), "id", "left_semi")
                          .groupBy("batch").count().collect())
            batches += [(r["count"], counts.get(r.batch, 0))
                        for r in entries.groupBy("batch").count().orderBy("batch").collect()]
        store.commit([rows, acks] if rows.rows else [acks])
        log.info("drained %d entries, wrote %d view rows", acks.rows, rows.rows)
        result = new if result is None else keyed_upsert(result, new, "e_id")
    if result is None:
        result = state.spark.createDataFrame([], MV_JOINED.schema)
    return Run(result, sum(n for n, _ in batches), sum(n for _, n in batches), {"batches": batches})


def catch_up(state: ChainState, rebuild_share: float = 0.5, run_ts: str | None = None) -> Run:
    """Process every pending entry at once: refresh the leaves they impact if these are
    less than ``rebuild_share`` of all leaves, otherwise rebuild the view. A refresh keeps
    rows of deleted leaves, a rebuild drops them. The result is the whole view."""
    done = apply_entries(state, clog.dedup_log(state.pending()), run_ts, rebuild_share=rebuild_share)
    return Run(state.view(), done.entries, done.rows_written, done.details)


def repair(state: ChainState, run_ts: str | None = None) -> Run:
    """Make the view match the current sources by changing only rows that differ in any
    column but ``synced_at``. Rows without a current leaf go. Nothing is written if no row
    differs. ``details`` counts the rows added, replaced and removed."""
    store = state.store
    fresh = view_rows(state, run_ts or now_text())
    kinds = {"missing": "added", "stale": "replaced", "extra": "removed"}
    drift = store.stage("view_repairs", view_drift(state.view(), fresh), kind="append", metrics={
        done: F.count(F.when(F.col("status") == status, F.lit(1))) for status, done in kinds.items()})
    counts = {done: int(drift.metrics.get(done) or 0) for done in kinds.values()}
    if drift.rows:
        differing = store.read_staged(drift).select("e_id")
        kept = state.view().join(differing, "e_id", "left_anti").select(*VIEW_COLUMNS)
        current = fresh.join(differing, "e_id", "left_semi").select(*VIEW_COLUMNS)
        store.write(VIEW, kept.unionByName(current))
    store.discard(drift)
    return Run(state.view(), rows_written=counts["added"] + counts["replaced"], details=counts)


def compact(state: ChainState) -> None:
    """Fold acknowledgements into the log, whose processed entries later scans skip.

    Run it now and then. From then on the store holds the log and new entries go there
    (:func:`chain_tables.log_changes`).
    """
    store = state.store
    if store.has(LOG_ACKS):
        store.commit([store.stage(LOG, state.log()), store.stage(LOG_ACKS, state.acks().limit(0))])


def audit(state: ChainState) -> DataFrame:
    """Leaves whose maintained view row is missing, extra or stale against the
    current sources (a refresh skipped, or a delete that never reached the view)."""
    return view_drift(state.view(), view_rows(state, REPLAY_RUN_TS))


def status(state: ChainState) -> DataFrame:
    """Rows stored in each table and the view, and entries in the log and still pending."""
    return _status(state, state.view())


def _status(state: ChainState, view: DataFrame) -> DataFrame:
    none = F.lit(None).cast("bigint")
    result = clog.backlog_totals(state.log()).select(F.lit(LOG).alias("table_name"), "row_count", "pending")
    for name, table in (*zip(CHAIN_NAMES, state.chain()), (VIEW, view)):
        result = result.unionByName(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                              none.alias("pending")))
    return result


# ---------------------------------------------------------------- queries over a folder

def _state(spark: SparkSession, folder: str, job: str, store: TableStore | None,
           given_view: bool = False) -> ChainState:
    return ChainState(spark, folder, store or TableStore.fresh(spark, job), given_view)


def rebuild_view(spark: SparkSession, folder: str, store: TableStore | None = None,
                 run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """Rebuild the joined view from the chain tables in ``folder``; returns the new view."""
    return rebuild(_state(spark, folder, "rebuild_view", store), run_ts).result


def refresh_view(spark: SparkSession, folder: str, store: TableStore | None = None,
                 batch_size: int = DEFAULT_BATCH_SIZE, run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """One refresh step over the log in ``folder``; returns the view rows it upserted."""
    return refresh(_state(spark, folder, "refresh_view", store), batch_size, run_ts).result


def drain_change_log(spark: SparkSession, folder: str, store: TableStore | None = None,
                     batch_size: int = DEFAULT_BATCH_SIZE, run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """Process the whole pending log; returns the view rows written."""
    return drain(_state(spark, folder, "drain_change_log", store), batch_size, run_ts).result


def catch_up_view(spark: SparkSession, folder: str, store: TableStore | None = None,
                  rebuild_share: float = 0.5, run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """Bring the folder's view current by the cheaper route; returns the whole view."""
    return catch_up(_state(spark, folder, "catch_up", store, True), rebuild_share, run_ts).result


def repair_view(spark: SparkSession, folder: str, store: TableStore | None = None,
                run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """Repair the folder's view against the folder's chain tables; returns the whole view."""
    return repair(_state(spark, folder, "repair_view", store, True), run_ts).result


def live_status(spark: SparkSession, folder: str, store: TableStore | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The state of the folder's view after one refresh step over the folder's log."""
    state = _state(spark, folder, "live_status", store, True)
    refresh(state, batch_size, REPLAY_RUN_TS)
    return status(state)


def impacted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf ids whose view rows the pending log forces to be recomputed."""
    src = _given(spark, folder)
    _, b, c, d, e = (src[n] for n in CHAIN_NAMES)
    return impacted_leaves(clog.pending_entries(src["change_triggers"]), b, c, d, e)


def _given(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def change_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per changed row in the pending log: its entries, latest entry id and leaves impacted."""
    src = _given(spark, folder)
    return ops.change_fanout(clog.pending_entries(src[LOG]), *(src[n] for n in CHAIN_NAMES[1:]))


def fanout_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Per root row: its chain_b children and the view rows below it."""
    src = _given(spark, folder)
    return ops.fanout_by_root(*(src[n] for n in CHAIN_NAMES))


def view_dropped_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves the view leaves out, with the first missing link."""
    src = _given(spark, folder)
    return ops.dropped_leaves(*(src[n] for n in CHAIN_NAMES))


def estimate_share(pending: DataFrame, b: DataFrame, c: DataFrame, d: DataFrame, e: DataFrame,
                   relative_sd: float = 0.02) -> DataFrame:
    """One row ``(impacted, leaves, share)`` for the entries in ``pending``.

    The impacted set is estimated with HyperLogLog++ sketches merged across
    partitions (no shuffle of leaf ids, no distinct); ``relative_sd`` 0.02 puts
    a 5% error at 2.5 standard deviations (about 99% of estimates fall inside),
    with a sketch a quarter the size of a 1% one. Leaves are counted exactly.
    """
    reached = impacted_leaves(pending, b, c, d, e, distinct=False)
    none = F.lit(None).cast("double")
    impacted = reached.agg(F.approx_count_distinct("e_id", relative_sd).cast("double").alias("impacted"),
                           none.alias("leaves"))
    leaves = e.agg(none.alias("impacted"), F.count(F.lit(1)).cast("double").alias("leaves"))
    both = impacted.unionByName(leaves).agg(F.max("impacted").alias("impacted"), F.max("leaves").alias("leaves"))
    return both.select("impacted", "leaves",
                       F.when(F.col("leaves") > 0, F.col("impacted") / F.col("leaves"))
                       .otherwise(F.lit(0.0)).alias("share"))


def impact_estimate(spark: SparkSession, folder: str, relative_sd: float = 0.02) -> DataFrame:
    """One row: estimated leaves impacted by the pending log, leaves, and their ratio,
    to choose between an incremental refresh and a full rebuild."""
    src = _given(spark, folder)
    _, b, c, d, e = (src[n] for n in CHAIN_NAMES)
    return estimate_share(clog.pending_entries(src["change_triggers"]), b, c, d, e, relative_sd)


def next_change_batch(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The next batch a refresh would claim: lowest pending ids, one row each."""
    src = _given(spark, folder)
    batch = clog.next_change_batch(clog.pending_entries(src["change_triggers"]), batch_size)
    return batch.select("id", "source_table", "pk_id", "op", "created_at", "error")


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the chain tables and of the view they join into, plus the
    total and pending entries of the change log."""
    state = _state(spark, folder, "status_report", None)
    return _status(state, view_rows(state, REPLAY_RUN_TS))


# ---------------------------------------------------------------- results stated in plain SQL

_VIEW_SELECT = """
SELECT e.id AS e_id, d.id AS d_id, c.id AS c_id, b.id AS b_id, a.id AS a_id,
       a.name AS a_name, b.value_b, c.value_c, d.value_d, e.value_e,
       greatest(a.updated_at, b.updated_at, c.updated_at, d.updated_at, e.updated_at)
           AS source_updated_at,
       TIMESTAMPTZ '{run_ts}+00' AS synced_at
FROM chain_e e
JOIN chain_d d ON d.id = e.d_id
JOIN chain_c c ON c.id = d.c_id
JOIN chain_b b ON b.id = c.b_id
JOIN chain_a a ON a.id = b.a_id
"""

# (source_table, pk_id, e_id) for each entry in relation `x` and each leaf it
# impacts, stated per table name as the join from the leaf up to the changed level.
_IMPACT_PAIRS_SQL = """
SELECT x.source_table, x.pk_id, e.id AS e_id FROM chain_e e JOIN chain_d d ON d.id = e.d_id
  JOIN chain_c c ON c.id = d.c_id JOIN chain_b b ON b.id = c.b_id
  JOIN x ON x.source_table = 'chain_a' AND x.pk_id = b.a_id
UNION
SELECT x.source_table, x.pk_id, e.id FROM chain_e e JOIN chain_d d ON d.id = e.d_id
  JOIN chain_c c ON c.id = d.c_id JOIN x ON x.source_table = 'chain_b' AND x.pk_id = c.b_id
UNION
SELECT x.source_table, x.pk_id, e.id FROM chain_e e JOIN chain_d d ON d.id = e.d_id
  JOIN x ON x.source_table = 'chain_c' AND x.pk_id = d.c_id
UNION
SELECT x.source_table, x.pk_id, e.id FROM chain_e e JOIN x ON x.source_table = 'chain_d' AND x.pk_id = e.d_id
UNION
SELECT x.source_table, x.pk_id, e.id FROM chain_e e JOIN x ON x.source_table = 'chain_e' AND x.pk_id = e.id
"""
_IMPACTED_SQL = f"SELECT DISTINCT e_id FROM ({_IMPACT_PAIRS_SQL})"

PENDING_SQL = ("SELECT DISTINCT id, source_table, pk_id, op, created_at, error FROM change_triggers "
                "WHERE processed_at IS NULL")

_VIEW_TIMES = ["source_updated_at", "synced_at"]
REBUILT_VIEW_SQL = sql_with_naive_times(_VIEW_SELECT.format(run_ts=REPLAY_RUN_TS), _VIEW_TIMES)

REFRESHED_BATCH_ROWS_SQL = f"""
WITH x AS (SELECT * FROM ({PENDING_SQL}) ORDER BY id LIMIT {DEFAULT_BATCH_SIZE}),
     hit AS ({_IMPACTED_SQL})
SELECT * FROM ({REBUILT_VIEW_SQL}) v WHERE v.e_id IN (SELECT e_id FROM hit)
"""

DRAINED_ROWS_SQL = f"""
WITH x AS ({PENDING_SQL}),
     hit AS ({_IMPACTED_SQL})
SELECT * FROM ({REBUILT_VIEW_SQL}) v WHERE v.e_id IN (SELECT e_id FROM hit)
"""

PENDING_IMPACT_SQL = f"""
WITH x AS ({PENDING_SQL})
{_IMPACTED_SQL}
"""

PENDING_FANOUT_SQL = f"""
WITH x AS ({PENDING_SQL}),
pairs AS ({_IMPACT_PAIRS_SQL}),
named AS (SELECT source_table, pk_id, count(DISTINCT id) AS entries, max(id) AS last_id
          FROM x GROUP BY source_table, pk_id),
hit AS (SELECT source_table, pk_id, count(DISTINCT e_id) AS impacted FROM pairs
        GROUP BY source_table, pk_id)
SELECT n.source_table, n.pk_id, n.entries, n.last_id, coalesce(h.impacted, 0) AS impacted
FROM named n LEFT JOIN hit h ON h.source_table = n.source_table AND h.pk_id = n.pk_id
"""

ROOT_FANOUT_SQL = f"""
SELECT a.id AS a_id,
       (SELECT count(*) FROM chain_b b WHERE b.a_id = a.id) AS b_rows,
       (SELECT count(*) FROM ({REBUILT_VIEW_SQL}) v WHERE v.a_id = a.id) AS leaves
FROM chain_a a
"""

DROPPED_LEAVES_SQL = """
SELECT e.id AS e_id,
       CASE WHEN d.id IS NULL THEN 'no_d' WHEN c.id IS NULL THEN 'no_c'
            WHEN b.id IS NULL THEN 'no_b' ELSE 'no_a' END AS reason
FROM chain_e e
LEFT JOIN chain_d d ON d.id = e.d_id
LEFT JOIN chain_c c ON c.id = d.c_id
LEFT JOIN chain_b b ON b.id = c.b_id
LEFT JOIN chain_a a ON a.id = b.a_id
WHERE a.id IS NULL
"""

IMPACT_SHARE_SQL = f"""
WITH x AS ({PENDING_SQL}),
     hit AS ({_IMPACTED_SQL})
SELECT (SELECT count(*) FROM hit)::DOUBLE AS impacted,
       (SELECT count(*) FROM chain_e)::DOUBLE AS leaves,
       CASE WHEN (SELECT count(*) FROM chain_e) > 0
            THEN (SELECT count(*) FROM hit)::DOUBLE / (SELECT count(*) FROM chain_e) ELSE 0.0 END AS share
"""

NEXT_BATCH_SQL = sql_with_naive_times(
    f"SELECT * FROM ({PENDING_SQL}) ORDER BY id LIMIT {DEFAULT_BATCH_SIZE}", ["created_at"])

STATUS_SQL = f"""
SELECT 'chain_a' AS table_name, count(*) AS row_count, NULL::BIGINT AS pending FROM chain_a
UNION ALL SELECT 'chain_b', count(*), NULL FROM chain_b
UNION ALL SELECT 'chain_c', count(*), NULL FROM chain_c
UNION ALL SELECT 'chain_d', count(*), NULL FROM chain_d
UNION ALL SELECT 'chain_e', count(*), NULL FROM chain_e
UNION ALL SELECT 'mv_joined', count(*), NULL FROM ({REBUILT_VIEW_SQL})
UNION ALL SELECT 'change_triggers', count(DISTINCT id),
                 count(DISTINCT CASE WHEN processed_at IS NULL THEN id END) FROM change_triggers
"""

_LATER_VIEW = f"""
new_rows AS (SELECT * FROM ({REBUILT_VIEW_SQL}) v WHERE v.e_id IN (SELECT e_id FROM hit)),
kept AS (SELECT * FROM ({sql_with_naive_times("SELECT * FROM mv_joined", _VIEW_TIMES)}) m)
"""

CAUGHT_UP_VIEW_SQL = f"""
WITH x AS ({PENDING_SQL}),
hit AS ({_IMPACTED_SQL}), {_LATER_VIEW},
choice AS (SELECT (SELECT count(*) FROM x) > 0
                  AND (SELECT count(*) FROM hit) >= 0.5 * (SELECT count(*) FROM chain_e) AS whole)
SELECT * FROM ({REBUILT_VIEW_SQL}) WHERE (SELECT whole FROM choice)
UNION ALL SELECT * FROM new_rows WHERE NOT (SELECT whole FROM choice)
UNION ALL SELECT * FROM kept WHERE NOT (SELECT whole FROM choice) AND e_id NOT IN (SELECT e_id FROM new_rows)
"""

REPAIRED_VIEW_SQL = f"""
SELECT v.* REPLACE (CASE WHEN m.e_id IS NOT NULL THEN m.synced_at ELSE v.synced_at END AS synced_at)
FROM ({REBUILT_VIEW_SQL}) v
LEFT JOIN ({sql_with_naive_times("SELECT * FROM mv_joined", _VIEW_TIMES)}) m
  ON {" AND ".join(f"m.{c} IS NOT DISTINCT FROM v.{c}" for c in VIEW_COLUMNS if c != "synced_at")}
"""

LIVE_STATUS_SQL = f"""
WITH x AS (SELECT * FROM ({PENDING_SQL}) ORDER BY id LIMIT {DEFAULT_BATCH_SIZE}),
hit AS ({_IMPACTED_SQL}), {_LATER_VIEW}
SELECT table_name, row_count, pending FROM ({STATUS_SQL}) WHERE table_name NOT IN ('mv_joined', 'change_triggers')
UNION ALL SELECT 'mv_joined', (SELECT count(*) FROM (SELECT e_id FROM kept UNION SELECT e_id FROM new_rows)), NULL
UNION ALL SELECT table_name, row_count, pending - (SELECT count(*) FROM x) FROM ({STATUS_SQL})
          WHERE table_name = 'change_triggers'
"""
