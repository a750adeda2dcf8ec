"""The sync from all sources, with rows that arrive late, twice, moved and out of order."""

import datetime as dt

import pytest

from viewsmith.sources.store import TableStore
from viewsmith.streaming import source_sync

T = dt.datetime(2024, 1, 1)


def arrive(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, source_sync.SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def lines(store):
    rows = source_sync.current_lines(store).select("item_id", "order_id", "customer_name", "product_name", "quantity")
    return sorted(map(tuple, rows.collect()))


@pytest.fixture()
def sync(spark, scratch):
    """Lets rows arrive and returns the target's lines after the stream has taken them in."""
    for name, schema in source_sync.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/in/{name}")
    store = TableStore(spark, f"{scratch}/store", rows_per_bucket=2)

    def step(**tables):
        arrive(spark, f"{scratch}/in", **tables)
        source_sync.sync_sources(store, f"{scratch}/in", f"{scratch}/checkpoint")
        return lines(store)

    step.store = store
    return step


def test_lines_follow_all_four_sources(sync):
    def row(table, version, **values):
        values = {"created_at": T, "updated_at": T, "version": version} | values
        return tuple(values.get(c) for c in source_sync.SCHEMAS[table].names)

    def item(version, i, **values):
        return row("order_items", version, **{"id": i, "order_id": 1, "product_id": 1, "quantity": 5} | values)

    assert sync(order_items=[item(1, i) for i in (1, 2)], customers=[row("customers", 1, id=1, name="Ann")]) == []
    assert sync(shop_orders=[row("shop_orders", 1, id=1, customer_id=1)]) == []
    first = sync(products=[row("products", 3, id=1, name="pen")])
    assert first == [(1, 1, "Ann", "pen", 5), (2, 1, "Ann", "pen", 5)]
    # An older version changes nothing; of two new ones the later counts.
    assert sync(products=[row("products", 2, id=1, name="old")]) == first
    assert sync(customers=[row("customers", 3, id=1, name="Bo"), row("customers", 2, id=1, name="no")]) == [
        (1, 1, "Bo", "pen", 5), (2, 1, "Bo", "pen", 5)]
    # A line that loses its order leaves, one that gets it back returns.
    assert sync(order_items=[item(2, 1, order_id=None), item(2, 2, quantity=7)]) == [(2, 1, "Bo", "pen", 7)]
    assert sync(order_items=[item(3, 1)] + [item(1, i) for i in range(3, 30)]) == [
        (i, 1, "Bo", "pen", 7 if i == 2 else 5) for i in range(1, 30)]
    assert len(sync(order_items=[item(2, 3)])) == 29


def test_a_failure_before_the_target_is_written_loses_no_line(spark, sync, monkeypatch):
    rows = {"customers": [(1, "Ann", "x", T, 1)], "products": [(1, "pen", "y", T, 1)], "shop_orders": [(1, 1, T, T, 1)]}
    values = {"id": 1, "order_id": 1, "product_id": 1, "quantity": 5, "version": 1}
    with monkeypatch.context() as broken:
        broken.setattr(source_sync.ops, "to_target", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            sync(**rows, order_items=[tuple(map(values.get, source_sync.SCHEMAS["order_items"].names))])
    assert sync() == [(1, 1, "Ann", "pen", 5)]


def test_a_growing_table_gets_more_buckets(spark, scratch):
    store, schema = TableStore(spark, scratch, rows_per_bucket=10), "id bigint, v string"
    for top in (5, 100, 105, 110):
        store.write("t", spark.createDataFrame([(i, str(top)) for i in range(top - 5 if top > 100 else 0, top)], schema),
                    kind="upsert", key="id")
    assert store.state()["tables"]["t"]["buckets"] >= 10
    assert sorted(r.id for r in store.read("t").collect()) == list(range(110))
