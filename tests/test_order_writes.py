"""Writes that break a key or reference are refused, and gaps of the sync are delivered once."""

import datetime as dt

from helpers import write_tables
from viewsmith.plans import source_marks
from viewsmith.plans.order_sync import OrderState
from viewsmith.plans.order_writes import REFUSED, Write, apply_writes
from viewsmith.sources.store import TableStore


def at(hour, minute=0):
    return dt.datetime(2024, 4, 1, hour, minute)


def order_tables():
    return {"customers": [(1, "Ann", "Oslo", at(1)), (2, "Bo", "Rome", at(9))], "products": [(7, "pen", "tech", at(1))],
            "shop_orders": [(10, 1, at(1), at(1)), (11, 2, at(1), at(2)), (12, 2, at(1), at(3))],
            "order_items": [(100, 10, 7, 1, None, at(1)), (101, 11, 7, 1, None, at(4, 30)), (102, None, 7, 1, None, None)]}


def test_each_step_sees_what_the_steps_before_it_left(spark, scratch):
    write_tables(spark, scratch, order_tables())
    state = OrderState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    items = state.sources["order_items"]

    def ids(*values):
        return spark.createDataFrame([(x,) for x in values], "id bigint")

    new = [(100, 10, 7, 5, None, at(5)), (103, 11, 7, 5, None, at(5)), (104, 12, 8, 5, None, at(5)), (101, 12, 7, 5, None, at(5)),
           (105, None, None, 5, None, at(5))]
    found = apply_writes(state, [
        Write("delete", "order_items", ids(101)), Write("delete", "shop_orders", ids(10, 11)),
        Write("delete", "customers", ids(1, 2)), Write("delete", "products", ids(7)),
        Write("insert", "order_items", spark.createDataFrame(new, items.schema)), Write("delete", "order_items", ids(105))])
    assert sorted(map(tuple, found.collect())) == [
        ("delete", "customers", 1, "still_referenced"), ("delete", "customers", 2, "still_referenced"),
        ("delete", "order_items", 101, "applied"), ("delete", "order_items", 105, "applied"),
        ("delete", "products", 7, "still_referenced"), ("delete", "shop_orders", 10, "still_referenced"),
        ("delete", "shop_orders", 11, "applied"), ("insert", "order_items", 100, "duplicate_key"),
        ("insert", "order_items", 101, "applied"), ("insert", "order_items", 103, "missing_order"),
        ("insert", "order_items", 104, "missing_product"), ("insert", "order_items", 105, "applied")]
    assert sorted((r.id, r.quantity) for r in state.sources["order_items"].collect()) == [(100, 1), (101, 5), (102, 1)]
    assert sorted(r.id for r in state.sources["shop_orders"].collect()) == [10, 12]
    assert state.store.read(REFUSED).count() == 7 and state.store.state()["version"] == 1


def test_changes_in_gaps_are_delivered_once(spark, scratch):
    # Run 1 read at 2:00 and saved 5:00, so the change at 4:30 was skipped; the last run read at 8:00.
    marks = [(1, at(2), at(5)), (2, at(8), None)]
    write_tables(spark, scratch, {**order_tables(), "sync_marks": marks})
    state = OrderState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    ranges = source_marks.coverage(source_marks.run_ranges(state.sources["sync_marks"])).orderBy("range_from").collect()
    assert [(r.range_from.hour, r.range_to and r.range_to.hour, r.covered) for r in ranges] == [
        (0, 2, True), (2, 5, False), (5, 8, True), (8, None, False)]
    assert source_marks.deliver_gaps(state, "2024-04-02 00:00:00") == 1
    assert [r.item_id for r in state.target().collect()] == [101]
    assert source_marks.deliver_gaps(state, "2024-04-03 00:00:00") == 0
