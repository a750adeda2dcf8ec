"""Jobs that change the chain tables and record those changes in the log.

Source rows are always published before any log entry about them: a refresh
that reads an entry must find the new row. When the two cannot be one commit,
the table commit comes first; a crash in between loses only the entries, which
:func:`capture` recovers by comparing snapshots.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.functions.columns import now_text, run_stamp_utc, sql_with_naive_times
from viewsmith.model import CHAIN_LEVELS, CHAIN_NAMES
from viewsmith.operators import changelog as clog
from viewsmith.operators.hash_tree import differing_leaves, hash_tree, tree_diff
from viewsmith.operators.ordering import assign_sequence
from viewsmith.operators.tables import (cascade_level, max_key, sample_by_hash, value_changes, value_updates,
                                        with_values)
from viewsmith.plans.chain_view import DEFAULT_BATCH_SIZE, LOG, REPLAY_RUN_TS, ChainState
from viewsmith.session import default_partitions
from viewsmith.sources.store import Staged, TableStore
from viewsmith.sources.tables import Sources

log = logging.getLogger(__name__)

TREES = "hash_trees"


def _per_table_counts() -> dict:
    return {t: F.count(F.when(F.col("source_table") == F.lit(t), F.lit(1))) for t in CHAIN_NAMES}


def log_changes(state: ChainState, changes: DataFrame, run_ts: str) -> DataFrame:
    """Append ``(source_table, pk_id, op)`` changes to the log as pending entries.

    Entry ids continue from the highest id in the log, one apart, in
    (source_table, pk_id) order.
    """
    first_id = max_key(state.table(LOG), "id") + 1
    entries = clog.entries_from_changes(changes, first_id, run_stamp_utc(run_ts),
                                        default_partitions(state.spark))
    staged = state.store.write(LOG, entries, kind="append")
    return state.store.read_staged(staged)


def apply_updates(state: ChainState, batch_size: int = DEFAULT_BATCH_SIZE,
                  run_ts: str | None = None) -> DataFrame:
    """Apply the next batch of pending entries as labelled value updates.

    Each chain row the batch names gets the value ``{table}_{id}_u{n}``, ``n``
    being the highest entry id naming it, and ``updated_at`` = the run time.
    Each changed table is written as a new snapshot; all are published in one commit,
    before the log entries that describe the changes. Returns the changes.
    """
    run_ts = run_ts or now_text()
    store = state.store
    with store.scratch() as written:
        named = written(value_updates(clog.next_change_batch(state.pending(), batch_size)))
        changes = None
        for level in CHAIN_LEVELS:
            part = value_changes(state.table(level.table), level.table, level.value, named, run_stamp_utc(run_ts))
            changes = part if changes is None else changes.unionByName(part)
        report = store.stage("update_reports", changes, kind="append", metrics=_per_table_counts())
    changed = store.read_staged(report)
    if report.rows == 0:
        return changed
    publish = [report]
    for level in CHAIN_LEVELS:
        if report.metrics.get(level.table):
            own = changed.where(F.col("source_table") == F.lit(level.table))
            publish.append(store.stage(level.table, with_values(state.table(level.table), level.value, own)))
    store.commit(publish)
    log_changes(state, changed.select("source_table", F.col("id").alias("pk_id"), F.lit("UPDATE").alias("op")), run_ts)
    return changed


def load_batch(state: ChainState, batch: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Insert new rows of all chain tables at once, and log every insert.

    ``batch`` holds ``(source_table, key, parent_key, value)``: keys are the batch's own,
    unique per table, and ``parent_key`` names a row of the batch one level up (null for
    ``chain_a``). New ids follow the table's highest id in the order of the keys; log
    entries follow the log's highest id by table, then id. Rows and entries are published
    in one commit. Returns ``(source_table, id, parent_id, value, updated_at, entry_id)``.
    """
    stamp, store = run_stamp_utc(run_ts or now_text()), state.store
    entry_id = _highest_id(state.table(LOG)) + 1
    loaded, publish, parents = [], [], None
    with store.scratch() as written:
        for level in CHAIN_LEVELS:
            first = _highest_id(state.table(level.table)) + 1
            own = batch.where(F.col("source_table") == F.lit(level.table))
            rows = written(assign_sequence(own, ["key"], F.lit(first), "id", default_partitions(state.spark)))
            ids = rows.select(F.col("key").alias("parent_key"), F.col("id").alias("parent_id"))
            if parents is None:
                rows = rows.withColumn("parent_id", F.lit(None).cast("bigint"))
            else:
                rows = rows.join(parents, "parent_key", "left")
            parents = ids
            part = store.stage("loaded_rows", rows.select(
                "source_table", "id", "parent_id", "value", stamp.alias("updated_at"),
                (F.col("id") - first + entry_id).alias("entry_id")),
                kind="append", metrics={"orphans": F.count(F.when(F.col("parent_id").isNull(), F.lit(1)))})
            if level.parent_key and part.metrics.get("orphans"):
                raise ValueError(f"{part.metrics['orphans']} rows of {level.table} name no parent in the batch")
            entry_id += part.rows
            loaded.append(part)
            keys = [F.col("parent_id").alias(level.parent_key)] if level.parent_key else []
            publish.append(store.stage(level.table, store.read_staged(part).select(
                "id", *keys, F.col("value").alias(level.value), "updated_at"), kind="append"))
    result = store.read_staged(*loaded)
    entries = result.select(F.col("entry_id").alias("id"), "source_table", F.col("id").alias("pk_id"),
                            F.lit("INSERT").alias("op"), F.col("updated_at").alias("created_at"),
                            F.lit(None).cast("timestamp").alias("processed_at"), F.lit(None).cast("string").alias("error"))
    store.commit([*publish, *loaded, store.stage(LOG, entries, kind="append")])
    return result


def _highest_id(table: DataFrame) -> int:
    return table.agg(F.max("id")).first()[0] or 0


def write_rows(state: ChainState, table: str, rows: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Insert or update chain rows and log each one, as a database trigger would.

    Rows without ``updated_at`` get the run time. A row whose id the table
    already has is an UPDATE, otherwise an INSERT (an update that changes
    nothing is still logged). The rows are published first, as a new version of
    the table; their log entries follow in a second commit. Returns the entries.
    """
    run_ts = run_ts or now_text()
    if "updated_at" not in rows.columns:
        rows = rows.withColumn("updated_at", run_stamp_utc(run_ts))
    columns = state.table(table).columns
    rows = rows.select(*columns)
    existing = state.table(table).select("id", F.lit(True).alias("_exists"))
    staged = state.store.stage(table, rows, kind="upsert", key="id", base=state.sources.given(table))
    if staged.rows == 0:
        state.store.discard(staged)
        return state.spark.createDataFrame([], clog.LOG_SCHEMA)
    written = state.store.read_staged(staged)
    changes = written.select("id").join(existing, "id", "left").select(
        F.lit(table).alias("source_table"), F.col("id").alias("pk_id"),
        F.when(F.col("_exists"), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("op"))
    changes_staged = state.store.stage("write_batches", changes, kind="append")
    state.store.commit([staged, changes_staged])
    return log_changes(state, state.store.read_staged(changes_staged), run_ts)


def capture(state: ChainState, before: dict[str, DataFrame], run_ts: str | None = None) -> DataFrame:
    """Log the differences between ``before`` and the current chain tables.

    A row present now but not before is an INSERT; a row whose columns differ
    (nulls comparing equal) is an UPDATE; identical rows give nothing. Rows that
    disappeared are not logged: deletes do not propagate to the view.
    """
    run_ts = run_ts or now_text()
    diffs = None
    for name in CHAIN_NAMES:
        part = clog.snapshot_diff(before[name], state.table(name)).select(
            F.lit(name).alias("source_table"), "pk_id", "op")
        diffs = part if diffs is None else diffs.unionByName(part)
    return log_changes(state, diffs, run_ts)


def _stage_trees(state: ChainState) -> Staged:
    trees = [hash_tree(state.table(name)).select(F.lit(name).alias("source_table"), "*") for name in CHAIN_NAMES]
    return state.store.stage(TREES, reduce(DataFrame.unionByName, trees))


def store_trees(state: ChainState) -> None:
    """Keep a hash tree of each chain table as it is now, for :func:`capture_since_trees`."""
    state.store.commit([_stage_trees(state)])


def capture_since_trees(state: ChainState, before: dict[str, DataFrame], run_ts: str | None = None) -> DataFrame:
    """:func:`capture` for snapshots ``before`` whose hash trees were stored: the same entries, but
    only rows in parts of a table that changed are joined. The trees of the current tables
    take the place of the old ones once the entries are logged."""
    store, run_ts = state.store, run_ts or now_text()
    old = store.read(TREES)
    staged = _stage_trees(state)
    new, diffs = store.read_staged(staged), []
    with store.scratch() as written:
        for name in CHAIN_NAMES:
            trees = (tree.where(F.col("source_table") == F.lit(name)) for tree in (old, new))
            leaves = written(differing_leaves(*trees))
            diffs.append(tree_diff(before[name], state.table(name), leaves)
                         .select(F.lit(name).alias("source_table"), "pk_id", "op"))
        entries = log_changes(state, reduce(DataFrame.unionByName, diffs), run_ts)
    store.commit([staged])
    return entries


def delete_cascade(state: ChainState, targets: DataFrame) -> DataFrame:
    """Delete ``targets`` (``table_name, id``) and all their descendants.

    Each level's removed ids are written before the next level is computed, so every
    step is one semi-join against a set that Spark sizes from its files. Each table that
    loses rows is rewritten without them; the report and the new snapshots are published
    in one commit. Nothing is logged and the view is left alone: deletes do not
    propagate to it.
    """
    store = state.store
    report, removed = [], None
    for level in CHAIN_LEVELS:
        rows = cascade_level(state.table(level.table), level.table, targets, removed, level.parent_key)
        report.append(store.stage("deleted_rows", rows, kind="append"))
        removed = store.read_staged(report[-1])
    publish = list(report)
    for level, part in zip(CHAIN_LEVELS, report):
        if part.rows:
            gone = store.read_staged(part).select("id")
            table = state.table(level.table)
            publish.append(store.stage(level.table, table.join(gone, "id", "left_anti").select(*table.columns)))
    store.commit(publish)
    return store.read_staged(*report)


# ---------------------------------------------------------------- queries over a folder

def apply_chain_updates(spark: SparkSession, folder: str, store: TableStore | None = None,
                        batch_size: int = DEFAULT_BATCH_SIZE, run_ts: str | None = REPLAY_RUN_TS) -> DataFrame:
    """Apply the folder log's next batch as value updates; returns the changes."""
    state = ChainState(spark, folder, store or TableStore.fresh(spark, "apply_chain_updates"))
    return apply_updates(state, batch_size, run_ts)


def cascade_delete(spark: SparkSession, folder: str, store: TableStore | None = None,
                   targets: DataFrame | None = None) -> DataFrame:
    """Delete rows (default: root ``chain_a`` 1) with all descendants; returns the removed keys."""
    if targets is None:
        targets = spark.createDataFrame([("chain_a", 1)], "table_name string, id bigint")
    state = ChainState(spark, folder, store or TableStore.fresh(spark, "cascade_delete"))
    return delete_cascade(state, targets)


def sample_rows(spark: SparkSession, folder: str, table: str = "chain_e", n: int = 100,
                seed: int = 7) -> DataFrame:
    """A repeatable sample of ``n`` rows of ``table`` chosen by a seeded key hash."""
    return sample_by_hash(Sources(spark, folder)[table], n, seed)


CASCADE_FROM_ROOT_ONE_SQL = """
WITH ra AS (SELECT id FROM chain_a WHERE id = 1),
rb AS (SELECT id FROM chain_b WHERE a_id IN (SELECT id FROM ra)),
rc AS (SELECT id FROM chain_c WHERE b_id IN (SELECT id FROM rb)),
rd AS (SELECT id FROM chain_d WHERE c_id IN (SELECT id FROM rc)),
re AS (SELECT id FROM chain_e WHERE d_id IN (SELECT id FROM rd))
SELECT 'chain_a' AS table_name, id FROM ra UNION ALL SELECT 'chain_b', id FROM rb
UNION ALL SELECT 'chain_c', id FROM rc UNION ALL SELECT 'chain_d', id FROM rd
UNION ALL SELECT 'chain_e', id FROM re
"""

# Rows chosen by the seeded hash: the first 15 hex digits of md5('7:' || id).
HASH_SAMPLE_SQL = sql_with_naive_times("""
SELECT id, d_id, value_e, updated_at FROM chain_e
ORDER BY ('0x' || substr(md5('7:' || id::VARCHAR), 1, 15))::BIGINT, id
LIMIT 100
""", ["updated_at"])

UPDATED_VALUES_SQL = sql_with_naive_times(f"""
WITH batch AS (SELECT DISTINCT id, source_table, pk_id FROM change_triggers
               WHERE processed_at IS NULL ORDER BY id LIMIT {DEFAULT_BATCH_SIZE}),
named AS (SELECT source_table, pk_id, max(id) AS n FROM batch GROUP BY source_table, pk_id),
old AS (SELECT 'chain_a' AS source_table, id, name AS old_value FROM chain_a
        UNION ALL SELECT 'chain_b', id, value_b FROM chain_b
        UNION ALL SELECT 'chain_c', id, value_c FROM chain_c
        UNION ALL SELECT 'chain_d', id, value_d FROM chain_d
        UNION ALL SELECT 'chain_e', id, value_e FROM chain_e)
SELECT o.source_table, o.id, o.old_value,
       o.source_table || '_' || o.id::VARCHAR || '_u' || n.n::VARCHAR AS new_value,
       TIMESTAMPTZ '{REPLAY_RUN_TS}+00' AS updated_at
FROM named n JOIN old o ON o.source_table = n.source_table AND o.id = n.pk_id
""", ["updated_at"])
