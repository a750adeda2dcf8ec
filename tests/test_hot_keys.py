"""A key holding a third of all rows: the joins on it must be split by adaptive
execution (skew join), and results stay exact. Thresholds are scaled down to
the size of this small made-up data."""

import contextlib
import datetime as dt
import decimal
import io

import pytest
from pyspark.sql import functions as F

from helpers import write_tables
from viewsmith.model import ALL_TABLES
from viewsmith.operators import orders as ops
from viewsmith.sources.tables import Sources

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_join_is_split(skew_session, scratch):
    spark = skew_session
    t = dt.datetime(2024, 3, 5)
    n = 6000
    # made-up tables: customer 1 places a third of all orders
    customers = [(c, f"c{c}", "city", t) for c in range(1, 2001)]
    orders = [(o, 1 if o % 3 == 0 else 1 + o % 2000, t, t) for o in range(1, n + 1)]
    products = [(p, f"p{p}", "tech", t) for p in range(1, 51)]
    items = [(i, 1 + i % n, 1 + i % 50, 1, decimal.Decimal("1.00"), t) for i in range(1, 2 * n + 1)]
    write_tables(spark, scratch, {"customers": customers, "products": products, "order_items": items})
    # several files, so the shuffle has several map outputs to split the hot key by
    spark.createDataFrame(orders, ALL_TABLES["shop_orders"].schema).repartition(8).write.parquet(
        f"{scratch}/shop_orders.parquet")
    src = Sources(spark, scratch)
    lines = ops.order_denormalize(src["shop_orders"], src["customers"], src["order_items"], src["products"])
    assert lines.count() == 2 * n
    per_customer = lines.groupBy("customer_id").count().where(F.col("customer_id") == 1).first()["count"]
    customer_of = {o: c for o, c, _, _ in orders}
    assert per_customer == sum(1 for _, o, _, _, _, _ in items if customer_of[o] == 1)
    assert per_customer >= (2 * n) // 3
    assert len(lines.collect()) == 2 * n
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        lines.explain()
    plan = buffer.getvalue()
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan


def test_changed_lines_of_a_hot_order_are_split(skew_session, scratch):
    spark = skew_session
    old, new = dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)
    n = 12000
    # made-up lines: a third belong to order 1, and every tenth has no order
    lines = [(i, 1 if i % 3 == 0 else None if i % 10 == 1 else 2 + i % 3000, 1, 1, decimal.Decimal("1.00"), old)
             for i in range(1, n + 1)]
    spark.createDataFrame(lines, ALL_TABLES["order_items"].schema).repartition(8).write.parquet(
        f"{scratch}/order_items.parquet")
    write_tables(spark, scratch, {"customers": [(1, "c", "city", old)], "products": [(1, "p", "tech", old)],
                                  "shop_orders": [(o, None, old, new if o % 2 else old) for o in range(1, 3003)]})
    src = Sources(spark, scratch)
    found = ops.changed_items(src["shop_orders"], src["customers"], src["order_items"], src["products"],
                              lambda table: table.where(F.col("updated_at") > F.lit("2024-04-01").cast("timestamp_ntz")))
    assert sorted(r.id for r in found.collect()) == [i for i, order, *_ in lines if order and order % 2]
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        found.explain()
    assert "skew=true" in buffer.getvalue()


def test_leaves_are_counted_per_parent_before_any_join(spark, scratch):
    from viewsmith.operators import chain
    from test_chain_cases import tree
    write_tables(spark, scratch, tree())
    src = Sources(spark, scratch)
    counts = chain.fanout_by_root(*(src[f"chain_{x}"] for x in "abcde"))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 2, 3), (2, 1, 1), (3, 0, 0)]
