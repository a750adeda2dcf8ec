"""Sales per day and category, kept current from the analytics target read as a stream.

A later sync run may deliver an order line again with other values. Each micro-batch
therefore compares its lines with the latest ones seen so far, and records by how much
every day and category changed: the new amounts less those they replace. The totals are
the sums of these changes. Revenue is summed as decimals, so that an amount taken back
leaves nothing behind. A batch and its changes are published in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.model import ORDER_ANALYTICS
from viewsmith.operators.orders import latest_per_key
from viewsmith.sources.store import TableStore
from viewsmith.streaming import batch_tag, file_stream, run_query, table_files

LINES = "sales_lines"
CHANGES = "sales_changes"
REVENUE = "decimal(38,6)"
LINES_SCHEMA = f"item_id bigint, run_id bigint, sale_date date, category string, quantity bigint, revenue {REVENUE}"
GROUP = ["sale_date", "category"]


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("lines", "quantity")],
                                          F.sum("revenue").cast(REVENUE).alias("revenue"))


def apply_deliveries(store: TableStore, rows: DataFrame, batch_id: int) -> None:
    """Take one micro-batch of target rows into the totals. Rows of an older run than the
    one already counted for their line change nothing."""
    batch = batch_tag(rows, batch_id)
    if store.has_batch(batch):
        return
    with store.scratch() as written:
        lines = written(latest_per_key(rows.select(
            "item_id", "run_id", F.to_date("created_at").alias("sale_date"), "category", "quantity",
            (F.col("quantity") * F.col("price")).cast(REVENUE).alias("revenue")), ["item_id"], ["run_id"]))
        seen = written(store.read(LINES, schema=LINES_SCHEMA).join(lines.select("item_id"), "item_id", "left_semi"))
        newer = (lines.join(seen.select("item_id", F.col("run_id").alias("_seen")), "item_id", "left")
                 .where(F.col("_seen").isNull() | (F.col("run_id") > F.col("_seen"))).drop("_seen"))
        current = store.stage(LINES, newer, kind="upsert", key="item_id")
        if current.rows == 0:
            store.discard(current)
            return
        new = store.read_staged(current)
        old = seen.join(new.select("item_id"), "item_id", "left_semi")
        changes = new.select(*GROUP, F.lit(1).alias("lines"), "quantity", "revenue").unionByName(
            old.select(*GROUP, F.lit(-1).alias("lines"), (-F.col("quantity")).alias("quantity"),
                       (-F.col("revenue")).alias("revenue")))
        store.commit([current, store.stage(CHANGES, _summed(changes), kind="append")], batch)


def totals(store: TableStore) -> DataFrame:
    """``(sale_date, category, lines, quantity, revenue)`` as of the last micro-batch."""
    changes = store.read(CHANGES, schema=f"sale_date date, category string, lines bigint, quantity bigint, "
                                         f"revenue {REVENUE}")
    return _summed(changes).where(F.col("lines") > 0).withColumn("revenue", F.col("revenue").cast("double"))


def sales_stream(spark: SparkSession, target_path: str, store: TableStore, checkpoint: str, glob: str | None = None,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str = "30 seconds"):
    """Start (or resume) the stream over the target's files under ``target_path``."""
    stream = file_stream(spark, target_path, ORDER_ANALYTICS.schema, glob, max_files_per_trigger)
    writer = (stream.writeStream.queryName("sales_totals").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_deliveries(store, df, batch_id)))
    return run_query(writer, available_now, processing_time)


def stream_sales_totals(spark: SparkSession, folder: str, store: TableStore | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the folder's analytics target into sales totals; returns them."""
    store = store or TableStore.fresh(spark, "stream_sales_totals")
    path, glob = table_files(spark, folder, ORDER_ANALYTICS.name)
    sales_stream(spark, path, store, f"{store.root}/checkpoints/sales", glob, max_files_per_trigger=max_files_per_trigger)
    store.state(refresh=True)
    return totals(store)


SALES_TOTALS_SQL = """
SELECT created_at::DATE AS sale_date, category, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
       sum(quantity * price) AS revenue
FROM (SELECT * FROM order_analytics QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC) = 1)
GROUP BY ALL
"""
