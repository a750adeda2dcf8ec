"""Refreshing the view once per burst of changes.

A row that keeps changing would be recomputed with every batch of its log entries. Here
entries wait until their row has been quiet for a while; then all entries of the burst
are processed together. Waiting entries are a table of the view's store, written before
the stream moves on, so a stop loses none, and an entry that arrives late still counts.

A burst is a run of changes of one row, each at most the quiet time after the one before.
Changes of a row within one quiet time always belong together, so entries are summed up
per row and such a span first, and a row with very many entries is no burden to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsmith.functions.columns import sql_with_naive_times
from viewsmith.model import CHAIN_LEVELS, CHANGE_TRIGGERS
from viewsmith.operators import changelog as clog
from viewsmith.operators.chain import chain_denormalize
from viewsmith.plans.chain_view import PENDING_SQL, REBUILT_VIEW_SQL, ChainState, apply_entries
from viewsmith.sources.store import TableStore
from viewsmith.streaming import batch_tag, file_stream, run_query, table_files

QUIET = dt.timedelta(hours=1)
SEEN = "debounced_entries"
SEEN_SCHEMA = "id bigint, source_table string, pk_id bigint, created_at timestamp"
ROW = ["source_table", "pk_id"]


def bursts(entries: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """``(source_table, pk_id, started_at, ended_at, entries)`` of each burst; ids are unique."""
    width = int(quiet / dt.timedelta(microseconds=1))
    spans = entries.groupBy(*ROW, F.floor(F.unix_micros("created_at") / F.lit(width)).alias("_span")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("n"))
    row = Window.partitionBy(*ROW).orderBy("_span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(row))
    starts = spans.withColumn("_new", (pause.isNull() | (pause > width)).cast("int"))
    return (starts.withColumn("_burst", F.sum("_new").over(row)).groupBy(*ROW, "_burst")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("entries"))
            .drop("_burst"))


def apply_log_batch(state: ChainState, rows: DataFrame, batch_id: int, quiet: dt.timedelta = QUIET) -> int:
    """Take in one micro-batch of the log, and refresh the view for bursts that have ended:
    their row did not change for longer than ``quiet`` before the latest entry seen.
    Returns the entries processed."""
    store, batch = state.store, batch_tag(rows, batch_id)
    if store.has_batch(batch):
        return 0
    state.sources.refresh()
    new = clog.dedup_log(rows.where(F.col("processed_at").isNull())).select("id", *ROW, "created_at")
    store.write(SEEN, new, kind="upsert", key="id", skip_empty=True)
    done = refresh_ended(state, quiet)
    store.commit([], batch)
    return done


def refresh_ended(state: ChainState, quiet: dt.timedelta | None = QUIET) -> int:
    """Refresh the view for the waiting bursts that have ended, or for all if ``quiet`` is
    None, and acknowledge their entries with the view rows. Returns the entries processed."""
    seen = state.store.read(SEEN, schema=SEEN_SCHEMA)
    acks = state.acks()
    waiting = seen if acks is None else seen.join(acks.select("id"), "id", "left_anti")
    if quiet is not None:
        latest = seen.agg(F.max("created_at")).scalar()
        ended = bursts(waiting, quiet).where(F.col("ended_at") < latest - F.lit(quiet)).select(*ROW, "started_at", "ended_at")
        waiting = waiting.join(ended, ROW).where(F.col("created_at").between(F.col("started_at"), F.col("ended_at")))
    return apply_entries(state, waiting.select("id", *ROW)).entries


def debounce(state: ChainState, log_path: str, checkpoint: str, glob: str | None = None, quiet: dt.timedelta = QUIET,
             available_now: bool = True, max_files_per_trigger: int | None = None, processing_time: str = "10 seconds"):
    """Start (or resume) the stream over the log files under ``log_path``. With
    ``available_now`` the input ends, so the bursts still waiting are refreshed, too."""
    stream = file_stream(state.spark, log_path, CHANGE_TRIGGERS.schema, glob, max_files_per_trigger)
    writer = (stream.writeStream.queryName("debounced_refresh").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: apply_log_batch(state, rows, batch_id, quiet)))
    query = run_query(writer, available_now, processing_time)
    if available_now:
        refresh_ended(state, None)
    return query


def burst_report(state: ChainState, quiet: dt.timedelta = QUIET) -> DataFrame:
    """All bursts so far, with the view rows that hang on the changed row."""
    view = chain_denormalize(*state.chain(), F.lit(None))
    keys = [level.parent_key for level in CHAIN_LEVELS[1:]] + ["e_id"]
    named = F.explode(F.array(*[F.struct(F.lit(level.table).alias("source_table"), F.col(key).alias("pk_id"))
                                for level, key in zip(CHAIN_LEVELS, keys)]))
    rows = view.select(named.alias("x")).groupBy("x.source_table", "x.pk_id").agg(F.count("*").alias("view_rows"))
    found = bursts(state.store.read(SEEN, schema=SEEN_SCHEMA), quiet)
    return found.join(rows, ROW, "left").select(*ROW, "started_at", "ended_at", "entries",
                                                F.coalesce("view_rows", F.lit(0)).alias("view_rows"))


def debounced_refresh(spark: SparkSession, folder: str, store: TableStore | None = None,
                      max_files_per_trigger: int | None = None, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Refresh the view for the folder's log read as a stream, once per burst; returns the bursts."""
    state = ChainState(spark, folder, store or TableStore.fresh(spark, "debounced_refresh"))
    path, glob = table_files(spark, folder, "change_triggers")
    debounce(state, path, f"{state.store.root}/checkpoints/debounced_refresh", glob, quiet,
             max_files_per_trigger=max_files_per_trigger)
    return burst_report(state, quiet)


BURSTS_SQL = sql_with_naive_times(f"""
WITH x AS ({PENDING_SQL}),
turns AS (SELECT *, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new
          FROM x WINDOW w AS (PARTITION BY source_table, pk_id ORDER BY created_at, id)),
parts AS (SELECT *, sum(new) OVER (PARTITION BY source_table, pk_id ORDER BY created_at, id) AS part FROM turns),
v AS ({REBUILT_VIEW_SQL}),
below AS ({" UNION ALL ".join(
    f"SELECT 'chain_{x}' AS source_table, {x}_id AS pk_id, count(*) AS n FROM v GROUP BY {x}_id" for x in "abcde")})
SELECT p.source_table, p.pk_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS entries,
       coalesce(any_value(n), 0) AS view_rows
FROM parts p LEFT JOIN below b ON b.source_table = p.source_table AND b.pk_id = p.pk_id
GROUP BY p.source_table, p.pk_id, part
""", ["started_at", "ended_at"])
