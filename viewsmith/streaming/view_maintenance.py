"""Keep the chain view current from the change log read as a stream.

Each micro-batch keeps its pending entries, finds the leaves they impact,
recomputes those view rows from the sources as they stand, and publishes the
upsert together with the entries' acknowledgement in one commit tagged with the
batch id. Rows are recomputed rather than patched, so repeated deliveries,
replayed batches and any split of the log into batches give the same view. No
streaming state is kept: the sources are re-read by each batch, and a
stream-stream join would treat an update as an extra row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.model import CHANGE_TRIGGERS, MV_JOINED
from viewsmith.operators import changelog as clog
from viewsmith.plans.chain_view import VIEW, ChainState, apply_entries
from viewsmith.sources.store import TableStore
from viewsmith.streaming import batch_tag, file_stream, run_query, table_files


def apply_log_batch(state: ChainState, entries: DataFrame, batch_id: int) -> int:
    """Refresh the view for one micro-batch of log entries; returns rows upserted."""
    batch = batch_tag(entries, batch_id)
    if state.store.has_batch(batch):
        return 0
    state.sources.refresh()
    pending = clog.dedup_log(entries.where(F.col("processed_at").isNull()))
    return apply_entries(state, pending, batch=batch).rows_written


def maintain_view(state: ChainState, log_path: str, checkpoint: str, glob: str | None = None,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  query_name: str = "view_maintenance", processing_time: str = "10 seconds"):
    """Start (or resume) the maintenance stream over the log files under ``log_path``."""
    stream = file_stream(state.spark, log_path, CHANGE_TRIGGERS.schema, glob, max_files_per_trigger)
    writer = (stream.writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_log_batch(state, df, batch_id)))
    return run_query(writer, available_now, processing_time)


def stream_view_maintenance(spark: SparkSession, folder: str, store: TableStore | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the maintenance stream over the folder's log until caught up; returns
    the view rows it wrote (the store starts with an empty view)."""
    store = store or TableStore.fresh(spark, "stream_view_maintenance")
    state = ChainState(spark, folder, store)
    path, glob = table_files(spark, folder, "change_triggers")
    maintain_view(state, path, f"{store.root}/checkpoints/view_maintenance",
                  glob=glob,
                  max_files_per_trigger=max_files_per_trigger)
    store.state(refresh=True)
    return store.read(VIEW, schema=MV_JOINED.schema)
