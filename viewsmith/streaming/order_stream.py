"""Continuous order sync: order lines read as a stream, joined to the current
orders, customers and products, and appended to the analytics target.

Each micro-batch re-reads the three dimension tables as they stand when it runs
and joins its lines to the rows of them it references (inner joins: a line
whose order, customer or product is missing is dropped, as in the batch sync).
The rows are appended
through the store in a commit tagged with the batch id, so a replayed batch is
applied once and a restarted query neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.functions.columns import now_text, run_stamp_ntz
from viewsmith.model import ORDER_ANALYTICS, ORDER_ITEMS
from viewsmith.operators import orders as ops
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources
from viewsmith.streaming import batch_tag, file_stream, run_query, table_files

TARGET = ORDER_ANALYTICS.name
STREAM_COLUMNS = [c for c in ORDER_ANALYTICS.columns if c != "run_id"]


def sync_line_batch(sources: Sources, store: TableStore, lines: DataFrame, batch_id: int) -> int:
    """Join one micro-batch of lines to the dimension tables as they stand now.

    Only the orders, customers and products the batch references take part
    (semi-joins against the batch's keys), so a batch never shuffles the
    dimension tables whole. The batch is cached while it is used four times.
    """
    batch = batch_tag(lines, batch_id)
    if store.has_batch(batch):
        return 0
    sources.refresh()
    lines = lines.persist()
    try:
        joined = ops.lines_for_items(sources["shop_orders"], sources["customers"], lines, sources["products"])
        rows = ops.to_target(joined, F.lit(batch_id), run_stamp_ntz(now_text()))
        staged = store.stage(TARGET, rows, kind="append")
    finally:
        lines.unpersist()
    if staged.rows == 0:
        store.discard(staged)
        return 0
    store.commit([staged], batch)
    return staged.rows


def order_sync_stream(sources: Sources, store: TableStore, items_path: str, checkpoint: str,
                      glob: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None, query_name: str = "order_sync",
                      processing_time: str = "30 seconds"):
    """Start (or resume) the order sync stream over the line files under ``items_path``."""
    stream = file_stream(sources.spark, items_path, ORDER_ITEMS.schema, glob, max_files_per_trigger)
    writer = (stream.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: sync_line_batch(sources, store, df, batch_id)))
    return run_query(writer, available_now, processing_time)


def stream_order_sync(spark: SparkSession, folder: str, store: TableStore | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's order lines into a fresh target; returns the rows appended."""
    store = store or TableStore.fresh(spark, "stream_order_sync")
    path, glob = table_files(spark, folder, "order_items")
    order_sync_stream(Sources(spark, folder), store, path, f"{store.root}/checkpoints/order_sync",
                      glob=glob,
                      max_files_per_trigger=max_files_per_trigger)
    store.state(refresh=True)
    return store.read(TARGET, schema=ORDER_ANALYTICS.schema).select(*STREAM_COLUMNS)
