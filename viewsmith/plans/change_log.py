"""Reports and maintenance jobs over the change log.

Every count is over distinct entry ids, because entries can be delivered more
than once; copies share the id and are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewsmith.functions.columns import sql_with_naive_times
from viewsmith.operators import changelog as clog
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return Sources(spark, folder)["change_triggers"]


def dedup_change_log(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Write the log with one row per entry id as a new snapshot; returns it."""
    store = store or TableStore.fresh(spark, "dedup_change_log")
    staged = store.write("change_triggers", clog.dedup_log(_log(spark, folder)), kind="snapshot")
    return store.read_staged(staged)


def backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    """Pending backlog per table name: size, entries with an error, oldest and newest."""
    return clog.backlog_age(_log(spark, folder))


def late_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Pending entries below the highest processed id (late commits and stragglers)."""
    return clog.late_entries(_log(spark, folder))


def refresh_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long processed entries waited before a refresh took them, per table name."""
    return clog.refresh_latency(_log(spark, folder))


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries and pending entries per (table name, op), as a batch job."""
    return clog.change_counts(_log(spark, folder))


DEDUPED_LOG_SQL = sql_with_naive_times("SELECT DISTINCT * FROM change_triggers",
                                       ["created_at", "processed_at"])

BACKLOG_AGE_SQL = sql_with_naive_times("""
SELECT source_table, count(*) AS pending, count(error) AS with_error,
       min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM (SELECT DISTINCT * FROM change_triggers WHERE processed_at IS NULL)
GROUP BY source_table
""", ["oldest_created_at", "newest_created_at"])

LATE_ENTRIES_SQL = sql_with_naive_times("""
SELECT DISTINCT id, source_table, pk_id, op, created_at FROM change_triggers
WHERE processed_at IS NULL
  AND id < (SELECT max(id) FROM change_triggers WHERE processed_at IS NOT NULL)
""", ["created_at"])

CHANGE_COUNTS_SQL = """
SELECT source_table, op, count(*) AS entries, count(*) FILTER (WHERE processed_at IS NULL) AS pending
FROM (SELECT DISTINCT * FROM change_triggers)
GROUP BY source_table, op
"""

# Exact percentiles (with a band of +-1% in rank around each), for checking the
# sketch-based report within its error.
REFRESH_LATENCY_SQL = """
SELECT source_table, count(*) AS processed,
       quantile_disc(w, 0.49) AS p50_low, quantile_disc(w, 0.51) AS p50_high,
       quantile_disc(w, 0.94) AS p95_low, quantile_disc(w, 0.96) AS p95_high,
       max(w) AS max_seconds
FROM (SELECT DISTINCT id, source_table,
             epoch_us(processed_at) / 1e6 - epoch_us(created_at) / 1e6 AS w
      FROM change_triggers WHERE processed_at IS NOT NULL)
GROUP BY source_table
"""

HOURLY_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, created_at::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_at::TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       source_table, count(DISTINCT id) AS entries
FROM change_triggers GROUP BY ALL
"""
