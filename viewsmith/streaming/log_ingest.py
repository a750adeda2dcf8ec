"""Ingest the change log as a stream: drop repeated deliveries, keep running counts.

Deduplication keeps the ids seen so far in the streaming state store, keyed and
partitioned by id, so a copy arriving in a later micro-batch, or after a restart,
is still recognised. A copy may arrive at any time, so this state holds every id
ever seen. The streams keep it in RocksDB, on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.model import CHANGE_TRIGGERS, LOG_COLUMNS
from viewsmith.sources.store import TableStore
from viewsmith.streaming import batch_tag, file_stream, keep_state_on_disk, run_query, table_files

COUNTS = "change_counts"


def dedup_stream(spark: SparkSession, log_path: str, output: str, checkpoint: str,
                 glob: str | None = None, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Append the first delivery of each entry id to Parquet files under ``output``.

    The file sink records committed batches in its own log, so a restarted query
    neither loses nor repeats rows.
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, log_path, CHANGE_TRIGGERS.schema, glob, max_files_per_trigger)
    writer = (stream.dropDuplicates(["id"]).select(*LOG_COLUMNS).writeStream
              .format("parquet").option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return run_query(writer, available_now)


def _publish_counts(store: TableStore, counts: DataFrame, batch_id: int) -> None:
    batch = batch_tag(counts, batch_id)
    if not store.has_batch(batch):
        store.write(COUNTS, counts, batch=batch)


def counts_stream(spark: SparkSession, log_path: str, store: TableStore, checkpoint: str,
                  glob: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None, query_name: str = "change_counts"):
    """Maintain distinct entries and pending entries per (table name, op).

    Entries are de-duplicated by id in streaming state and the counts are a
    streaming aggregation, both kept in the checkpoint; each micro-batch publishes
    the complete counts as a new snapshot, so replays leave them unchanged.
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, log_path, CHANGE_TRIGGERS.schema, glob, max_files_per_trigger)
    counts = (stream.dropDuplicates(["id"]).groupBy("source_table", "op").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("processed_at").isNull(), F.lit(1))).alias("pending")))
    writer = (counts.writeStream.outputMode("complete").queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _publish_counts(store, df, batch_id)))
    return run_query(writer, available_now)


VOLUME = "hourly_volume"


def _publish_volume(store: TableStore, rows: DataFrame, batch_id: int) -> None:
    batch = batch_tag(rows, batch_id)
    if not store.has_batch(batch):
        store.write(VOLUME, rows, kind="upsert", key="_window_key", batch=batch, skip_empty=True)


def volume_stream(spark: SparkSession, log_path: str, store: TableStore, checkpoint: str,
                  glob: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None, query_name: str = "hourly_volume"):
    """Entries per hour of ``created_at`` and table name, as a windowed stream.

    Every entry counts, however late it arrives, and repeated deliveries count once.
    Each micro-batch upserts the windows it changed (update mode).
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, log_path, CHANGE_TRIGGERS.schema, glob, max_files_per_trigger)
    counts = (stream.dropDuplicates(["id"])
              .groupBy(F.window("created_at", "1 hour"), "source_table")
              .agg(F.count(F.lit(1)).alias("entries")))
    rows = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "source_table", "entries",
        F.concat_ws("|", F.col("window.start").cast("string"), F.coalesce("source_table", F.lit("\u0000")))
        .alias("_window_key"))
    writer = (rows.writeStream.outputMode("update").queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _publish_volume(store, df, batch_id)))
    return run_query(writer, available_now)


def stream_log_volume(spark: SparkSession, folder: str, store: TableStore | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's log into hourly volumes per table name; returns them."""
    store = store or TableStore.fresh(spark, "stream_log_volume")
    path, glob = table_files(spark, folder, "change_triggers")
    volume_stream(spark, path, store, f"{store.root}/checkpoints/volume", glob=glob,
                  max_files_per_trigger=max_files_per_trigger)
    store.state(refresh=True)
    schema = "window_start timestamp, window_end timestamp, source_table string, entries bigint"
    if not store.has(VOLUME):
        return spark.createDataFrame([], schema)
    return store.read(VOLUME).select("window_start", "window_end", "source_table", "entries")


def stream_dedup_change_log(spark: SparkSession, folder: str, store: TableStore | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's log through deduplication; returns the first deliveries."""
    store = store or TableStore.fresh(spark, "stream_dedup_change_log")
    output = f"{store.root}/streams/dedup_output"
    path, glob = table_files(spark, folder, "change_triggers")
    dedup_stream(spark, path, output, f"{store.root}/checkpoints/dedup", glob=glob,
                 max_files_per_trigger=max_files_per_trigger)
    return spark.read.schema(CHANGE_TRIGGERS.schema).parquet(output)


def stream_change_counts(spark: SparkSession, folder: str, store: TableStore | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's log into running counts; returns the final counts."""
    store = store or TableStore.fresh(spark, "stream_change_counts")
    path, glob = table_files(spark, folder, "change_triggers")
    counts_stream(spark, path, store, f"{store.root}/checkpoints/counts", glob=glob,
                  max_files_per_trigger=max_files_per_trigger)
    store.state(refresh=True)
    return store.read(COUNTS, schema="source_table string, op string, entries bigint, pending bigint")
