"""Streams over a log split into files that arrive in two waves, with a stop and
a restart from the checkpoint in between; the result must equal the batch answer."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import data_dir, duck, sql_rows, spark_rows
from viewsmith.plans import chain_view, change_log, order_sync
from viewsmith.plans.chain_view import CHAIN_NAMES, ChainState
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources
from viewsmith.streaming import log_ingest, order_stream, sales_totals, view_maintenance

SF = "sf0.01"


def split(table: str, target: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files (in file order) and return their paths."""
    rows = pq.read_table(os.path.join(data_dir(), SF, f"{table}.parquet"))
    os.makedirs(target, exist_ok=True)
    size = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


def _aside(path: str) -> str:
    folder = os.path.dirname(path) + "-later"
    os.makedirs(folder, exist_ok=True)
    return os.path.join(folder, os.path.basename(path))


def hide(paths):
    """Move files out of the watched folder so that they 'arrive' later."""
    for p in paths:
        os.rename(p, _aside(p))


def arrive(paths):
    for p in paths:
        os.rename(_aside(p), p)


def test_view_stream_resumes_and_equals_drain(spark, scratch):
    log_dir = f"{scratch}/log"
    files = split("change_triggers", log_dir, 6)
    hide(files[3:])
    store = TableStore(spark, f"{scratch}/store")
    state = ChainState(spark, os.path.join(data_dir(), SF), store)
    ckpt = f"{scratch}/ckpt"
    view_maintenance.maintain_view(state, log_dir, ckpt, max_files_per_trigger=1)
    arrive(files[3:])
    view_maintenance.maintain_view(state, log_dir, ckpt, max_files_per_trigger=2)
    store.state(refresh=True)
    con = duck(os.path.join(data_dir(), SF))
    assert (spark_rows(state.view(), drop=("synced_at",))
            == sql_rows(con, chain_view.DRAINED_ROWS_SQL, drop=("synced_at",)))


def test_dedup_stream_no_loss_no_repeats(spark, scratch):
    log_dir = f"{scratch}/log"
    files = split("change_triggers", log_dir, 5)
    hide(files[2:])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    log_ingest.dedup_stream(spark, log_dir, out, ckpt, max_files_per_trigger=1)
    arrive(files[2:])
    log_ingest.dedup_stream(spark, log_dir, out, ckpt, max_files_per_trigger=1)
    result = spark.read.parquet(out)
    con = duck(os.path.join(data_dir(), SF))
    assert spark_rows(result) == sql_rows(con, change_log.DEDUPED_LOG_SQL)


def test_count_stream_survives_restart(spark, scratch):
    log_dir = f"{scratch}/log"
    files = split("change_triggers", log_dir, 4)
    hide(files[1:])
    store = TableStore(spark, f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    log_ingest.counts_stream(spark, log_dir, store, ckpt, max_files_per_trigger=1)
    arrive(files[1:])
    log_ingest.counts_stream(spark, log_dir, store, ckpt, max_files_per_trigger=1)
    store.state(refresh=True)
    con = duck(os.path.join(data_dir(), SF))
    assert spark_rows(store.read(log_ingest.COUNTS)) == sql_rows(con, change_log.CHANGE_COUNTS_SQL)


def test_order_stream_each_line_once(spark, scratch):
    items_dir = f"{scratch}/items"
    files = split("order_items", items_dir, 4)
    hide(files[2:])
    store = TableStore(spark, f"{scratch}/store")
    sources = Sources(spark, os.path.join(data_dir(), SF))
    ckpt = f"{scratch}/ckpt"
    order_stream.order_sync_stream(sources, store, items_dir, ckpt, max_files_per_trigger=1)
    arrive(files[2:])
    order_stream.order_sync_stream(sources, store, items_dir, ckpt, max_files_per_trigger=1)
    store.state(refresh=True)
    got = store.read(order_stream.TARGET).select(*order_stream.STREAM_COLUMNS)
    con = duck(os.path.join(data_dir(), SF))
    sql = f"SELECT * EXCLUDE (run_id) FROM ({order_sync.FIRST_SYNC_ROWS_SQL})"
    assert spark_rows(got, drop=("synced_at",)) == sql_rows(con, sql, drop=("synced_at",))


@pytest.mark.parametrize("stream, table", [
    (view_maintenance.stream_view_maintenance, "change_triggers"),
    (log_ingest.stream_dedup_change_log, "change_triggers"),
    (log_ingest.stream_change_counts, "change_triggers"),
    (log_ingest.stream_log_volume, "change_triggers"),
    (order_stream.stream_order_sync, "order_items"),
])
def test_streams_read_a_table_that_is_a_folder_of_part_files(spark, scratch, stream, table):
    given = os.path.join(data_dir(), "sf0.001")
    for name in ("customers", "products", "shop_orders", "order_items", "change_triggers", *CHAIN_NAMES):
        if name == table:
            spark.read.parquet(f"{given}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        else:
            os.symlink(f"{given}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = spark_rows(stream(spark, scratch), drop=("synced_at",))
    assert rows and rows == spark_rows(stream(spark, given), drop=("synced_at",))


def test_hourly_volume_counts_entries_that_arrive_newest_first(spark, scratch):
    rows = pq.read_table(os.path.join(data_dir(), SF, "change_triggers.parquet")).sort_by([("created_at", "descending")])
    log_dir = f"{scratch}/change_triggers.parquet"
    os.makedirs(log_dir)
    size = -(-rows.num_rows // 6)
    for i in range(6):
        path = f"{log_dir}/part-{i}.parquet"
        pq.write_table(rows.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = log_ingest.stream_log_volume(spark, scratch, max_files_per_trigger=1)
    assert spark_rows(got) == sql_rows(duck(os.path.join(data_dir(), SF)), change_log.HOURLY_VOLUME_SQL)


def test_a_new_checkpoint_on_the_same_store_loses_no_entry(spark, scratch):
    log_dir = f"{scratch}/log"
    files = split("change_triggers", log_dir, 2)
    hide(files[1:])
    store = TableStore(spark, f"{scratch}/store")
    state = ChainState(spark, os.path.join(data_dir(), SF), store)
    view_maintenance.maintain_view(state, log_dir, f"{scratch}/first")
    hide(files[:1])
    arrive(files[1:])
    view_maintenance.maintain_view(state, log_dir, f"{scratch}/second")
    store.state(refresh=True)
    con = duck(os.path.join(data_dir(), SF))
    assert (spark_rows(state.view(), drop=("synced_at",))
            == sql_rows(con, chain_view.DRAINED_ROWS_SQL, drop=("synced_at",)))


def test_sales_totals_follow_replaced_lines_in_any_order_of_files(spark, scratch):
    target = f"{scratch}/order_analytics.parquet"
    files = split("order_analytics", target, 4)
    for i, path in enumerate(files):  # the newest runs arrive first
        os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    hide(files[:2])
    store, ckpt = TableStore(spark, f"{scratch}/store"), f"{scratch}/ckpt"
    sales_totals.sales_stream(spark, target, store, ckpt, max_files_per_trigger=1)
    arrive(files[:2])
    sales_totals.sales_stream(spark, target, store, ckpt, max_files_per_trigger=1)
    con = duck(os.path.join(data_dir(), SF))
    assert spark_rows(sales_totals.totals(store)) == sql_rows(con, sales_totals.SALES_TOTALS_SQL)
