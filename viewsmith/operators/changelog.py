"""The change log: which source rows changed, and which entries are still pending.

An entry is ``(id, source_table, pk_id, op, created_at, processed_at, error)``.
Entries may be delivered more than once; copies share the id and are identical,
so every count below is over distinct ids. Progress is a flag per entry
(``processed_at``), never an offset: an entry committed late with an id below
processed ones is still pending.

The given log is never rewritten. Acknowledgements are appended to a separate
table of ``(id, processed_at)`` and joined on read, which is how a refresh marks
its batch processed in the same commit as its view upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsmith.model import LOG_COLUMNS
from viewsmith.operators.ordering import assign_sequence, lowest_distinct

LOG_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in (
    ("id", T.LongType()), ("source_table", T.StringType()), ("pk_id", T.LongType()), ("op", T.StringType()),
    ("created_at", T.TimestampType()), ("processed_at", T.TimestampType()), ("error", T.StringType()))])


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per entry id. Copies are identical, so any copy will do; the
    aggregation is partial, so copies collapse before the shuffle."""
    return log.dropDuplicates(["id"]).select(*LOG_COLUMNS)


def _first_acks(acks: DataFrame) -> DataFrame:
    return acks.groupBy("id").agg(F.min("processed_at").alias("_acked_at"))


def apply_acks(log: DataFrame, acks: DataFrame | None) -> DataFrame:
    """The log as readers see it: acknowledged entries get ``processed_at`` set
    to their first acknowledgement and ``error`` cleared."""
    if acks is None:
        return log
    joined = log.join(_first_acks(acks), "id", "left")
    acked = F.col("_acked_at").isNotNull()
    return joined.select(
        "id", "source_table", "pk_id", "op", "created_at",
        F.when(acked, F.col("_acked_at")).otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(acked, F.lit(None).cast("string")).otherwise(F.col("error")).alias("error"),
    )


def pending_entries(log: DataFrame, acks: DataFrame | None = None) -> DataFrame:
    """Entries not yet processed (copies included). The flag filter reaches the
    scan; only the pending part meets the acknowledgements."""
    pending = log.where(F.col("processed_at").isNull())
    if acks is not None:
        pending = pending.join(acks.select("id"), "id", "left_anti")
    return pending


def next_change_batch(pending: DataFrame, batch_size: int = 1000) -> DataFrame:
    """The ``batch_size`` pending entries with the lowest ids, one row per id.

    Only ids are ranked: each partition keeps its ``batch_size`` lowest
    distinct ids (:func:`lowest_distinct`), so the backlog is never shuffled to
    claim a batch. Full rows are fetched back by a semi-join with that bounded
    id set.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    ids = lowest_distinct(pending, "id", batch_size)
    return pending.join(ids, "id", "left_semi").dropDuplicates(["id"])


def backlog_age(log: DataFrame) -> DataFrame:
    """Per table name as written: pending entries, those with an error, and the
    oldest and newest creation times among them."""
    pending = dedup_log(log.where(F.col("processed_at").isNull()))
    return pending.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count("error").alias("with_error"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
    )


def late_entries(log: DataFrame) -> DataFrame:
    """Pending entries with an id below the highest processed id: the ones a
    reader that tracks an offset instead of a flag would skip forever."""
    highest = log.where(F.col("processed_at").isNotNull()).agg(F.max("id"))
    pending = log.where(F.col("processed_at").isNull() & (F.col("id") < highest.scalar()))
    return (pending.dropDuplicates(["id"])
            .select("id", "source_table", "pk_id", "op", "created_at"))


def change_counts(log: DataFrame) -> DataFrame:
    """Per (table name, op) as written: distinct entries and how many are pending."""
    return dedup_log(log).groupBy("source_table", "op").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("processed_at").isNull(), F.lit(1))).alias("pending"),
    )


def refresh_latency(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table name: processed entries and how long they waited, in seconds,
    from creation to processing (median, 95th percentile, maximum).

    Percentiles come from mergeable sketches (``percentile_approx``), combined
    across partitions, so a table with most of the entries never sends them all
    to one task; rank error is about 1/``accuracy``.
    """
    done = dedup_log(log.where(F.col("processed_at").isNotNull()))
    wait = F.unix_micros("processed_at") - F.unix_micros("created_at")
    seconds = (wait / F.lit(1_000_000.0)).alias("_wait")
    return done.select("source_table", seconds).groupBy("source_table").agg(
        F.count(F.lit(1)).alias("processed"),
        F.percentile_approx("_wait", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("_wait", 0.95, accuracy).alias("p95_seconds"),
        F.max("_wait").alias("max_seconds"),
    )


def backlog_totals(log: DataFrame) -> DataFrame:
    """One row: distinct entries and distinct pending entries."""
    return dedup_log(log).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("processed_at").isNull(), F.lit(1))).alias("pending"),
    )


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """``(pk_id, op)`` for rows of ``after`` that are new (INSERT) or differ from
    their ``before`` version in any column, nulls comparing equal (UPDATE)."""
    cols = [c for c in after.columns]
    old = before.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_old"))
    new = after.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_new"))
    joined = new.join(old, "_k", "left")
    op = (F.when(F.col("_old").isNull(), F.lit("INSERT"))
          .when(~F.col("_new").eqNullSafe(F.col("_old")), F.lit("UPDATE")))
    return joined.select(F.col("_k").alias("pk_id"), op.alias("op")).where(F.col("op").isNotNull())


def entries_from_changes(changes: DataFrame, first_id: Column, created_at: Column,
                         partitions: int) -> DataFrame:
    """Log entries for ``(source_table, pk_id, op)`` changes: ids from
    ``first_id`` upward in (source_table, pk_id) order, created now, pending."""
    numbered = assign_sequence(changes, ["source_table", "pk_id"], first_id, "id", partitions)
    return numbered.select(
        "id", "source_table", "pk_id", "op", created_at.alias("created_at"),
        F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("error"),
    )
