"""Continuous order sync from all four sources: a new or changed order, customer, product
or line updates every order line it touches in the analytics target.

Each source is a stream of row versions, which may arrive in any order. A stream-stream
join would have to keep all rows of all sources in its state and would treat a change as a
further row. So the newest version of every row is kept as a table of the store instead.
Each micro-batch puts its rows there, finds the lines that they touch, and joins these
anew. A line whose order, customer or product is still missing follows when that arrives.

The source tables are published before the target. A micro-batch that is replayed after a
failure in between finds its own versions there, counts them as changed again, and so
delivers their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsmith.functions.columns import now_text, run_stamp_ntz
from viewsmith.model import ORDER_ANALYTICS, ORDER_TABLES
from viewsmith.operators import orders as ops
from viewsmith.sources.store import TableStore
from viewsmith.streaming import batch_tag, file_stream, run_query

TARGET = ORDER_ANALYTICS.name
LINE_COLUMNS = [c for c in ORDER_ANALYTICS.columns if c != "run_id"]
SCHEMAS = {table.name: T.StructType([*table.schema, T.StructField("version", T.LongType())]) for table in ORDER_TABLES}


def version_stream(store: TableStore, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Row versions of all sources as one stream, with a column for each source that holds
    its row. The files of each are those that appear in ``folder/<table>``."""
    streams = []
    for name in SCHEMAS:
        rows = file_stream(store.spark, f"{folder}/{name}", SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
        streams.append(rows.select(F.struct("*").alias(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def newest_rows(store: TableStore, name: str) -> DataFrame:
    """The newest version of every row of a source so far. ``changed_by`` names the
    micro-batch that wrote a row last."""
    return store.read(name, schema=T.StructType([*SCHEMAS[name], T.StructField("changed_by", T.StringType())]))


def keep_newest(store: TableStore, name: str, versions: DataFrame, tag: str) -> None:
    """Put rows of the micro-batch ``tag`` among the newest, unless there is a later version."""
    newest = ops.latest_per_key(versions, ["id"], ["version"])
    # Whole rows are shuffled only where they are written; to find later versions, ids and versions do.
    given = versions.groupBy("id").agg(F.max("version").alias("_new"))
    later = newest_rows(store, name).select("id", "version").join(given, "id").where("version > _new").select("id")
    store.write(name, newest.join(later, "id", "left_anti").select(*newest.columns, F.lit(tag).alias("changed_by")),
                kind="upsert", key="id", skip_empty=True)


def sync_version_batch(store: TableStore, versions: DataFrame, batch_id: int) -> int:
    """Take in one micro-batch of :func:`version_stream`; returns the lines written."""
    batch = batch_tag(versions, batch_id)
    if store.has_batch(batch):
        return 0
    tag = f"{batch[0]}:{batch_id}"
    versions = versions.persist()
    try:
        for name in SCHEMAS:
            keep_newest(store, name, versions.where(F.col(name).isNotNull()).select(f"{name}.*"), tag)
    finally:
        versions.unpersist()
    tables = {name: newest_rows(store, name) for name in SCHEMAS}
    orders, customers, items, products = (tables[x] for x in ("shop_orders", "customers", "order_items", "products"))
    with store.scratch() as written:
        # Most lines of a large batch changed themselves; only others are looked up through their keys.
        touched = written(items.where(F.col("changed_by") == tag).unionByName(ops.changed_items(
            orders, customers, items.where(F.col("changed_by") != tag), products,
            lambda table: table.where(F.col("changed_by") == tag))))
        joined = ops.lines_for_items(orders, customers, touched, products)
        # A line that no longer joins leaves the target.
        staged = store.stage(TARGET, ops.to_target(joined, F.lit(batch_id), run_stamp_ntz(now_text())), kind="upsert",
                             key="item_id", gone=touched.select(F.col("id").alias("item_id")))
    store.commit([staged], batch)
    return staged.rows


def sync_sources(store: TableStore, folder: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, processing_time: str = "30 seconds"):
    """Start (or resume) the sync of the row versions under ``folder`` into the store's target."""
    writer = (version_stream(store, folder, max_files_per_trigger).writeStream.queryName("source_sync")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: sync_version_batch(store, rows, batch_id)))
    return run_query(writer, available_now, processing_time)


def current_lines(store: TableStore) -> DataFrame:
    """The analytics target as the last micro-batch left it, one row per order line."""
    store.state(refresh=True)
    return store.read(TARGET, schema=ORDER_ANALYTICS.schema).select(*LINE_COLUMNS)
