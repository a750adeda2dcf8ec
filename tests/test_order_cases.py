"""Watermark sync on small hand-built order tables (all rows made up for the test).

One customer and two products. Order 1 has item 1 (product 1) and item 2
(product 2); order 2 has no items; order 3 has a null customer and item 3.
Every update time is before the mark unless a case says otherwise.
"""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, spark_rows, write_tables
from viewsmith.model import ORDER_ANALYTICS
from viewsmith.operators import orders as ops
from viewsmith.plans import order_sync
from viewsmith.plans.order_sync import OrderState
from viewsmith.sources.store import TableStore

OLD = dt.datetime(2024, 3, 5, 8, 0, 0, 250000)
MARK = dt.datetime(2024, 3, 20)
NEW = dt.datetime(2024, 4, 2)


def tables(customer_at=OLD, product2_at=OLD, item1_at=OLD, product1_at=OLD):
    return {
        "customers": [(1, "Ana Ruiz", "Lyon", customer_at)],
        "products": [(1, "lamp", "tech", product1_at), (2, "scarf", "fashion", product2_at)],
        "shop_orders": [(1, 1, dt.datetime(2024, 3, 1, 9, 30, 15, 999999), OLD),
                        (2, 1, dt.datetime(2024, 3, 2), OLD), (3, None, dt.datetime(2024, 3, 3), OLD)],
        "order_items": [(1, 1, 1, 2, decimal.Decimal("10.50"), item1_at),
                        (2, 1, 2, 1, decimal.Decimal("99.99"), OLD),
                        (3, 3, 1, 4, decimal.Decimal("20.00"), OLD)],
    }


def items(df):
    return sorted(r.item_id for r in df.collect())


def state_at(spark, folder, store, **changes):
    write_tables(spark, folder, tables(**changes))
    return OrderState(spark, folder, store)


def test_first_run_is_a_full_load_then_nothing_changes(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    state = state_at(spark, f"{scratch}/v1", store)
    first = order_sync.sync(state, run_ts="2024-05-01 00:00:00")
    assert items(first.result) == [1, 2] and first.run_id == 1
    row = first.result.where(F.col("item_id") == 1).collect()[0]
    assert row.created_at == dt.datetime(2024, 3, 1, 9, 30, 15)  # cut to whole seconds
    assert row.price == 10.5 and row.quantity == 2
    assert first.mark_after == OLD.strftime("%Y-%m-%d %H:%M:%S.%f")  # latest time read, not the clock
    second = order_sync.sync(state, run_ts="2024-05-01 00:05:00")
    assert second.rows_written == 0 and second.mark_after == first.mark_after
    assert state.mark() == first.mark_after


@pytest.mark.parametrize("changes,expected", [
    ({"customer_at": NEW}, [1, 2]),
    ({"product2_at": NEW}, [2]),
    ({"item1_at": MARK}, []),
    ({"item1_at": None, "product1_at": NEW}, [1]),
])
def test_incremental_runs_pick_changed_lines(spark, scratch, changes, expected):
    store = TableStore(spark, f"{scratch}/store")
    # A previous run (run 1) left the mark at MARK.
    store.commit([], properties={order_sync.MARK: str(MARK), order_sync.RUN_ID: 1})
    state = state_at(spark, scratch, store, **changes)
    run = order_sync.sync(state, run_ts="2024-05-01 00:00:00")
    assert items(run.result) == expected
    assert run.run_id == 2
    if expected:
        assert run.mark_after == NEW.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        assert run.mark_after == run.mark_before


def test_failed_run_keeps_the_mark(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/store")
    state = state_at(spark, scratch, store)

    def failing(*args, **kwargs):
        raise RuntimeError("target unavailable")

    monkeypatch.setattr(TableStore, "commit", failing)
    with pytest.raises(RuntimeError):
        order_sync.sync(state, run_ts="2024-05-01 00:00:00")
    monkeypatch.undo()
    assert state.mark() == "1970-01-01 00:00:00"
    assert items(order_sync.sync(state, run_ts="2024-05-01 00:00:00").result) == [1, 2]


def test_compaction_keys(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    state = state_at(spark, scratch, store)
    order_sync.sync(state, run_ts="2024-05-01 00:00:00")
    order_sync.sync(state, run_ts="2024-05-01 00:10:00", run_id=2)  # nothing new
    # Deliver the same lines again, as a retried load would.
    fresh = OrderState(spark, scratch, TableStore(spark, f"{scratch}/other"))
    again = order_sync.sync(fresh, run_ts="2024-05-01 00:20:00", run_id=3)
    target = state.target().unionByName(again.result)
    assert items(ops.compact_target(target)) == [1, 2]
    by_order_and_time = ops.latest_per_key(target, ["order_id", "created_at"], ["run_id", "item_id"])
    assert items(by_order_and_time) == [2]


def test_merge_replaces_lines_by_key(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    state = OrderState(spark, scratch, store, given_target=True)
    write_tables(spark, scratch, {**tables(), "order_analytics": [
        (1, 1, 1, "old name", "Lyon", "lamp", "tech", 2, 10.5, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 6)),
        (1, 9, 4, "gone", "Nice", "pen", "food", 1, 1.0, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 6)),
    ]})
    merged = order_sync.sync_merge(state, run_ts="2024-05-01 00:00:00")
    rows = {r.item_id: r for r in merged.result.collect()}
    assert sorted(rows) == [1, 2, 9]  # deleted item 9 stays
    assert rows[1].customer_name == "Ana Ruiz" and rows[1].run_id == 2
    assert rows[9].customer_name == "gone"


def test_cluster_writes_disjoint_sorted_files(spark, scratch):
    import glob
    rows = [(1, i, 1000 - i, "n", "c", "p", "k", 1, 1.0, dt.datetime(2024, 3, 1 + i % 20), OLD)
            for i in range(400)]
    write_tables(spark, scratch, {"order_analytics": rows})
    store = TableStore(spark, f"{scratch}/store")
    out = order_sync.cluster(OrderState(spark, scratch, store, given_target=True), partitions=4)
    assert out.count() == 400
    import pyarrow.parquet as pq
    ranges = []
    for path in sorted(glob.glob(f"{store.root}/data/order_analytics/*/*.parquet")):
        keys = [(r["order_id"], r["created_at"]) for r in pq.read_table(path).to_pylist()]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_repeated_syncs_read_through_compaction_equal_the_join(spark):
    import os
    from helpers import data_dir
    folder = os.path.join(data_dir(), "sf0.01")
    state = OrderState(spark, folder, TableStore.fresh(spark, "sync-invariant"))
    first = order_sync.sync(state, run_ts="2024-05-01 00:00:00")
    assert first.rows_written > 0
    later = "2024-05-02 00:00:00"
    # made-up changes after the first run: a renamed customer, a new order with two lines
    state.write_rows("customers", spark.createDataFrame([(1, "Renamed Customer", "Oslo")],
                                                        "id bigint, name string, city string"), later)
    state.write_rows("shop_orders", spark.createDataFrame([(9_000_000_001, 1)], "id bigint, customer_id bigint"),
                     later)
    state.write_rows("order_items", spark.createDataFrame(
        [(9_000_000_011, 9_000_000_001, 7, 3, decimal.Decimal("12.34")),
         (9_000_000_012, 9_000_000_001, 8, 1, decimal.Decimal("5.00"))],
        "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(18,2)"), later)
    second = order_sync.sync(state, run_ts="2024-05-03 00:00:00")
    assert 0 < second.rows_written < first.rows_written  # only what changed
    assert second.mark_after.startswith("2024-05-02 00:00:00")
    o, c, i, p = state.tables()
    current = ops.to_target(ops.order_lines(o, c, i, p), F.lit(0), F.lit(None).cast("timestamp_ntz"))
    compacted = ops.compact_target(state.target())
    keep = ["item_id", "order_id", "customer_name", "city", "product_name", "category", "quantity",
            "price", "created_at"]
    assert compacted.select(*keep).exceptAll(current.select(*keep)).count() == 0
    assert current.select(*keep).exceptAll(compacted.select(*keep)).count() == 0
    assert order_sync.sync(state, run_ts="2024-05-04 00:00:00").rows_written == 0


def test_every_merge_writes_a_snapshot(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    write_tables(spark, scratch, {**tables(), "order_analytics": [
        (1, 9, 4, "gone", "Nice", "pen", "food", 1, 1.0, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 6))]})
    state = OrderState(spark, scratch, store, given_target=True)
    first = order_sync.sync_merge(state, run_ts="2024-05-01 00:00:00")
    assert sorted(r.item_id for r in first.result.collect()) == [1, 2, 9]
    # made-up change after the first merge: product 2 renamed
    later = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in (*tables(), "order_analytics")}
    later["products"] = spark.createDataFrame(
        [(1, "lamp", "tech", OLD), (2, "shawl", "fashion", NEW)], "id bigint, name string, category string, "
        "updated_at timestamp_ntz")
    state = OrderState(spark, later, store, given_target=True)
    second = order_sync.sync_merge(state, run_ts="2024-05-02 00:00:00")
    assert second.rows_written == 1 and second.run_id == 3
    target = store.state()["tables"]["order_analytics"]
    assert target["whole"] and len(target["parts"]) == 1
    rows = {r.item_id: r for r in second.result.collect()}
    assert sorted(rows) == [1, 2, 9] and rows[2].product_name == "shawl" and rows[2].run_id == 3
    assert rows[1].run_id == 2


def test_merges_keep_one_row_per_line_after_appends_and_idle_runs(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    store = TableStore.fresh(spark, "merge-append-merge")
    state = OrderState(spark, folder, store, given_target=True)
    first = spark_rows(order_sync.sync_merge(state).result)
    assert len({row[1] for row in first}) == len(first) > 0
    assert spark_rows(order_sync.sync_merge(state).result) == first
    state.set_mark("2024-04-20 00:00:00")
    appended = order_sync.sync(state)
    assert appended.rows_written > 0
    assert state.target().where(F.col("run_id") == appended.run_id).count() == appended.rows_written
    state.set_mark("2024-04-20 00:00:00")
    merged = order_sync.sync_merge(state).result
    assert merged.count() == merged.select("item_id").distinct().count() == len(first)


def test_looking_back_never_moves_the_mark_back(spark):
    state = OrderState(spark, os.path.join(data_dir(), "sf0.001"), TableStore.fresh(spark, "lookback"))
    latest = order_sync.sync(state).mark_after
    state.set_mark("2100-01-01 00:00:00.000000")
    order_sync.sync(state, lookback=dt.timedelta(days=40_000))
    assert latest < state.mark() == "2100-01-01 00:00:00.000000"


def test_an_idle_run_that_looks_back_writes_nothing(spark, scratch):
    state = state_at(spark, scratch, TableStore(spark, f"{scratch}/store"))
    first = order_sync.sync(state)
    again = order_sync.sync(state, lookback=dt.timedelta(days=1))
    assert first.rows_written == 2 and again.rows_written == 0 and state.mark() == first.mark_after


def test_resync_delivers_skipped_changes_and_keeps_the_mark(spark, scratch):
    # made-up marks: run 4 read on 1 April and saved a mark a day after product 2 changed
    write_tables(spark, scratch, {**tables(product2_at=NEW), "sync_marks": [
        (4, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 3)), (5, dt.datetime(2024, 4, 4), None)]})
    state = OrderState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    run = order_sync.resync(state)
    assert items(run.result) == [2] and run.run_id == 6 and state.mark() == "1970-01-01 00:00:00"


def test_a_large_target_is_clustered_by_several_tasks(spark, scratch):
    values = {"created_at": F.lit(OLD).cast("timestamp_ntz"), "order_id": F.col("id")}
    rows = spark.range(1_500_000).select(*[
        values.get(field.name, F.lit(1)).cast(field.dataType).alias(field.name) if field.name != "synced_at"
        else F.lit(OLD).cast("timestamp_ntz").alias("synced_at") for field in ORDER_ANALYTICS.schema])
    rows.write.parquet(f"{scratch}/order_analytics.parquet")
    out = order_sync.cluster_analytics(spark, scratch, TableStore(spark, f"{scratch}/store"))
    sizes = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and sum(sizes) == 1_500_000 and max(sizes) < 1_200_000


@pytest.mark.parametrize("rows_per_task", [2, 1_000_000])
def test_every_reason_of_an_unjoined_row_at_any_task_size(spark, rows_per_task):
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 9)], "id long, customer_id long")
    lines = [(1, 1, 1), (2, None, 1), (3, 8, None), (4, 3, 7), (5, 4, 1), (6, 1, None), (7, 1, 7)]
    items = spark.createDataFrame(lines, "id long, order_id long, product_id long")
    one = spark.createDataFrame([(1,)], "id long")
    found = ops.unjoined_orders(orders, one, items, one, rows_per_task=rows_per_task)
    assert sorted(map(tuple, found.collect())) == [
        ("order_items", 2, "null_order"), ("order_items", 3, "missing_order"), ("order_items", 4, "null_customer"),
        ("order_items", 5, "missing_customer"), ("order_items", 6, "null_product"), ("order_items", 7, "missing_product"),
        ("shop_orders", 2, "no_items")]
