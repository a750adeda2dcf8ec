"""Store commits, key assignment, sampling, write capture, catalog DDL, generators."""

import os
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import data_dir, write_tables
from test_chain_cases import T0, tree
from viewsmith.operators import ordering
from viewsmith.operators.changelog import assign_sequence
from viewsmith.operators.tables import sample_by_hash
from viewsmith.plans import chain_tables, chain_view, checks
from viewsmith.plans.chain_view import ChainState
from viewsmith.sources import catalog
from viewsmith.sources.generate import generate_chain, generate_orders
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources


def test_staged_rows_are_invisible_until_committed(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"))
    staged = store.stage("t", spark.createDataFrame([(3, "c")], "id bigint, v string"), kind="snapshot")
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    store.commit([staged])
    assert sorted(r.id for r in store.read("t").collect()) == [3]
    # a second object on the same folder sees the same state
    assert sorted(r.id for r in TableStore(spark, scratch).read("t").collect()) == [3]


def test_upserts_replace_rows_by_key(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "id bigint, v string"
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], schema))
    store.write("t", spark.createDataFrame([(2, "b2"), (3, "c")], schema), kind="upsert", key="id")
    store.write("t", spark.createDataFrame([(3, "c2")], schema), kind="upsert", key="id")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b2"), (3, "c2")]
    assert sorted(tuple(r) for r in TableStore(spark, scratch).read("t").collect()) == [
        (1, "a"), (2, "b2"), (3, "c2")]


def test_an_upsert_writes_only_the_buckets_it_touches(spark, scratch):
    store, schema = TableStore(spark, scratch, rows_per_bucket=50), "id bigint, v string"
    base = spark.range(1000).select("id", F.lit("old").alias("v"))
    store.write("t", base.where("id < 0"), kind="upsert", key="id", base=base)
    assert store.read("t", base=base).count() == 1000
    store.write("t", spark.createDataFrame([(0, "new")], schema), kind="upsert", key="id", base=base)

    def files():
        return {f: os.path.getmtime(f) for f in map(lambda f: f.removeprefix("file://"), store.read("t").inputFiles())}

    first = files()
    assert len(first) == 21  # 1,001 rows given, 50 in a bucket
    store.write("t", spark.createDataFrame([(5000, "app")], schema), kind="append")
    store.write("t", spark.createDataFrame([(7, "new"), (1001, "new")], schema), kind="upsert", key="id")
    later = files()
    assert len(later) == 21 and 1 <= len(set(later) - set(first)) <= 3
    assert all(first[f] == later[f] for f in set(first) & set(later))
    rows = {r.id: r.v for r in store.read("t").collect()}
    want = {i: "new" if i in (0, 7) else "old" for i in range(1000)} | {1001: "new", 5000: "app"}
    assert rows == want and store.read("t").count() == len(want)


@pytest.mark.parametrize("n", [0, 1, 40, 333, 999, 1000, 1001, 10**9])
def test_the_first_rows_at_any_number(spark, monkeypatch, n):
    monkeypatch.setattr("viewsmith.operators.ordering.SORTED_AT_ONCE", 30)
    monkeypatch.setattr("viewsmith.operators.ordering.RANGES", 8)
    draw = random.Random(n)
    values = [draw.choice([draw.randint(-2**62, 2**62), draw.randint(0, 50), 7]) for _ in range(1000)]
    rows = spark.createDataFrame(list(zip(values, range(1000))), "v bigint, k bigint").repartition(5)
    assert sorted(tuple(r) for r in ordering.first_rows(rows, "v", n, ("k",)).collect()) == sorted(zip(values, range(1000)))[:n]
    assert sorted(r.v for r in ordering.lowest_distinct(rows, "v", n).collect()) == sorted(set(values))[:n]


def test_empty_write_is_not_committed(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.write("t", spark.createDataFrame([], "id bigint"), skip_empty=True) is None
    assert not store.has("t")
    assert not os.path.exists(f"{scratch}/data/t") or not os.listdir(f"{scratch}/data/t")


def test_commit_numbers_cannot_be_taken_twice(spark, scratch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    first.state(), second.state()
    first.write("t", spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(RuntimeError):
        second.write("t", spark.createDataFrame([(2,)], "id bigint"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_assign_sequence_is_dense_and_ordered(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(3)
    got = assign_sequence(df, ["k"], F.lit(100), "seq", partitions).collect()
    assert sorted((r.seq, r.k) for r in got) == list(zip(range(100, 100 + len(keys)), sorted(keys)))


def test_sample_is_repeatable_across_partitionings(spark):
    e = Sources(spark, os.path.join(data_dir(), "sf0.01"))["chain_e"]
    first = sorted(r.id for r in sample_by_hash(e.repartition(3), 50, seed=11).collect())
    second = sorted(r.id for r in sample_by_hash(e.repartition(17), 50, seed=11).collect())
    other = sorted(r.id for r in sample_by_hash(e, 50, seed=12).collect())
    assert first == second and len(first) == 50 and first != other
    assert sample_by_hash(e, 10**9, seed=1).count() == e.count()


def test_written_rows_are_logged_and_refreshed(spark, scratch):
    write_tables(spark, scratch, {**tree(), "change_triggers": [(1, "chain_a", 3, "UPDATE", T0, T0, None)]})
    state = ChainState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    chain_view.rebuild(state, "2024-04-01 00:00:00")
    # made-up rows: one update of an existing leaf, one new leaf
    rows = spark.createDataFrame([(2, 1001, "e2 moved"), (5, 1003, "e5")], "id bigint, d_id bigint, value_e string")
    entries = chain_tables.write_rows(state, "chain_e", rows, run_ts="2024-04-02 00:00:00")
    got = sorted((r.id, r.pk_id, r.op) for r in entries.collect())
    assert got == [(2, 2, "UPDATE"), (3, 5, "INSERT")]
    chain_view.drain(state, run_ts="2024-04-03 00:00:00")
    view = {r.e_id: r for r in state.view().collect()}
    assert view[2].d_id == 1001 and view[2].value_e == "e2 moved" and 5 in view


def test_catalog_create_and_drop(spark, scratch):
    created = catalog.create_tables(spark, "viewsmith_test", scratch, ["chain_a", "chain_b"])
    assert created == ["chain_a", "chain_b"]
    assert spark.table("viewsmith_test.chain_b").columns == ["id", "a_id", "value_b", "updated_at"]
    catalog.create_tables(spark, "viewsmith_test", scratch, ["chain_a"])  # idempotent
    assert catalog.drop_tables(spark, "viewsmith_test", ["chain_b", "chain_a"]) == ["chain_b", "chain_a"]
    assert not spark.catalog.tableExists("viewsmith_test.chain_a")


def test_generated_tables_are_consistent(spark, scratch):
    tables = {**generate_orders(spark, 300, "2024-03-01 00:00:00", seed=5),
              **generate_chain(spark, 20, 3, "2024-03-01 00:00:00")}
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    src = Sources(spark, scratch)
    assert checks.run_checks(spark, src, checks.ORDER_CHECKS, TableStore(spark, f"{scratch}/q1")).count() == 0
    assert checks.run_checks(spark, src, checks.CHAIN_CHECKS, TableStore(spark, f"{scratch}/q2")).count() == 0
    lines = src["order_items"].groupBy("order_id").count()
    assert lines.agg(F.min("count"), F.max("count")).first() == (1, 5)
    assert src["order_items"].select("order_id").distinct().count() == 300
    assert src["chain_e"].count() == 60
    labels = sorted(r.value_b for r in src["chain_b"].where(F.col("a_id") == 2).collect())
    assert labels == ["b_2_0", "b_2_1", "b_2_2"]
    assert src["chain_a"].where(F.col("id") == 1).first().name == "a_0"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**15, max_value=10**15), min_size=0, max_size=80),
       st.integers(min_value=1, max_value=12))
def test_lowest_distinct_matches_sorted_set(spark, values, n):
    from viewsmith.operators.ordering import lowest_distinct
    # repeat some values many times, as repeated deliveries do
    rows = [(v,) for v in values] + [(values[0],)] * 50 if values else []
    df = spark.createDataFrame(rows, "id bigint").repartition(4)
    got = [r.id for r in lowest_distinct(df, "id", n).orderBy("id").collect()]
    assert got == sorted(set(values))[:n]


def test_numbering_many_rows_gives_every_number_once(spark):
    rows = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).alias("id"))
    numbered = assign_sequence(rows, ["id"], F.lit(1), "seq", 8)
    found = numbered.agg(F.countDistinct("seq"), F.min("seq"), F.max("seq"), F.sum("id")).first()
    assert tuple(found)[:3] == (2_000_000, 1, 2_000_000)


def test_a_refresh_with_nothing_pending_returns_no_rows(spark, scratch):
    state = ChainState(spark, os.path.join(data_dir(), "sf0.001"), TableStore(spark, f"{scratch}/store"))
    chain_view.drain(state)
    assert chain_view.refresh(state).result.count() == 0


def test_a_read_opens_one_state_file_after_many_commits(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/store")
    for i in range(100):
        store.commit([], properties={"n": i})
    opened = []
    original = TableStore._path
    monkeypatch.setattr(TableStore, "_path", lambda self, name: opened.append(name) or original(self, name))
    assert TableStore(spark, f"{scratch}/store").latest_property("n") == 99
    assert opened == ["_commits", f"_commits/{100:020d}.json"]


def test_later_commits_of_a_table_apply_in_order(spark, scratch):
    store, schema = TableStore(spark, f"{scratch}/store"), "id bigint, v string"
    for i in range(12):  # more than nine, so that the order is not that of the digits
        store.write("t", spark.createDataFrame([(1, f"v{i}"), (i + 2, "x")], schema), kind="upsert", key="id")
    rows = {r.id: r.v for r in store.read("t").collect()}
    assert rows[1] == "v11" and len(rows) == 13
