"""Deletes that reach the targets, paths that follow moves, and snapshots compared by hash trees."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, write_tables
from test_chain_cases import T0, log_rows, tree
from viewsmith.operators import deletes as ops
from viewsmith.operators import hash_tree
from viewsmith.operators.chain import impacted_leaves
from viewsmith.plans import chain_tables, chain_view, deletes, order_sync, paths
from viewsmith.plans.chain_view import ChainState
from viewsmith.plans.order_sync import OrderState
from viewsmith.sources.store import TableStore


@pytest.mark.parametrize("buckets", [1, 7, 1000])
def test_obsolete_keys_are_those_that_the_sources_lack(spark, buckets):
    held = spark.range(500).withColumn("rows", F.lit(1))
    current = spark.range(700).where("id % 100 <> 3")
    assert sorted(r.id for r in ops.obsolete_keys(held, current, buckets).collect()) == [3, 103, 203, 303, 403]
    same = ops.key_digests(held, buckets).exceptAll(ops.key_digests(spark.range(499, -1, -1), buckets))
    assert same.count() == 0


def test_deleted_rows_leave_both_targets(spark, scratch):
    folder, store = f"{data_dir()}/sf0.001", TableStore(spark, scratch, rows_per_bucket=100)
    chain, orders = ChainState(spark, folder, store), OrderState(spark, folder, store)
    chain_view.rebuild(chain, "2024-05-01 00:00:00")
    order_sync.sync(orders, "2024-05-01 00:00:00")
    assert deletes.propagate(chain, orders)[0].count() == 0 and store.state()["version"] == 2
    leaf, line = chain.view().first().e_id, orders.target().first().item_id
    for table, key in (("chain_e", leaf), ("order_items", line)):
        store.write(table, spark.createDataFrame([(key,)], "id bigint"), kind="delete", key="id",
                    base=chain.sources.given(table))
    view, target = chain.view().count(), orders.target().count()
    found, removed = deletes.propagate(chain, orders)
    assert sorted(map(tuple, found.collect())) == [("mv_joined", leaf, 1), ("order_analytics", line, 1)]
    assert removed == {"mv_joined": 1, "order_analytics": 1}
    assert chain.view().count() == view - 1 and chain.view().where(F.col("e_id") == leaf).count() == 0
    assert orders.target().count() == target - 1
    assert deletes.propagate(chain, orders)[0].count() == 0


def test_paths_follow_moves_inserts_and_deletes(spark, scratch):
    write_tables(spark, scratch, {**tree(), "change_triggers": log_rows()})
    state = ChainState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    assert {r.change for r in paths.refresh_paths(state).collect()} == {"new"}
    # c101 moves below b12, leaf 1 below d1003, leaf 9 is new below an absent row, and leaf 2 is gone.
    chain_tables.write_rows(state, "chain_c", spark.createDataFrame([(101, 12, "c", T0)], state.table("chain_c").schema))
    leaves = spark.createDataFrame([(1, 1003, "e", T0), (9, 77, "e", T0)], state.table("chain_e").schema)
    chain_tables.write_rows(state, "chain_e", leaves)
    state.store.write("chain_e", spark.createDataFrame([(2,)], "id bigint"), kind="delete", key="id")
    changed = [("chain_c", 101), ("chain_e", 1), ("chain_e", 9), ("chain_e", 2)]
    assert paths.update_paths(state, spark.createDataFrame(changed, "source_table string, pk_id bigint")) == 4
    stored = sorted(tuple(r) for r in state.store.read(paths.PATHS).collect())
    assert stored == [(1, 1003, 102, 12, 2), (3, 1001, 101, 12, 2), (4, 1002, 102, 12, 2), (9, 77, None, None, None)]
    assert {r.change for r in paths.refresh_paths(state).collect()} == {"same"}
    for table, key in [("chain_a", 2), ("chain_a", 1), ("chain_b", 12), ("chain_c", 101), ("chain_d", 77), ("chain_e", 9),
                       ("chain_e", 2), ("chain_x", 1)]:
        entries = spark.createDataFrame([(table, key)], "source_table string, pk_id bigint")
        looked_up = sorted(r.e_id for r in paths.impacted_by_path(state.store.read(paths.PATHS), entries).collect())
        assert looked_up == sorted(r.e_id for r in impacted_leaves(entries, *state.chain()[1:]).collect())


def test_hash_trees_lead_to_the_rows_that_changed(spark):
    before = spark.range(5000).select("id", F.col("id").cast("string").alias("v"))
    after = before.where("id <> 9").withColumn("v", F.when(F.col("id") == 77, None).otherwise(F.col("v"))).union(
        spark.createDataFrame([(6000, "new")], "id bigint, v string"))
    leaves = hash_tree.differing_leaves(hash_tree.hash_tree(before), hash_tree.hash_tree(after.repartition(3)))
    assert 1 <= leaves.count() <= 3
    assert hash_tree.rows_in(before, leaves).count() < 10
    found = hash_tree.tree_diff(before, after, leaves).collect()
    assert sorted(map(tuple, found)) == [(77, "UPDATE"), (6000, "INSERT")]


def test_capture_by_trees_logs_what_a_full_comparison_does(spark, scratch):
    write_tables(spark, scratch, {**tree(), "change_triggers": log_rows(("chain_e", 1))})
    logs = []
    for number, capture in enumerate((chain_tables.capture, chain_tables.capture_since_trees)):
        state = ChainState(spark, scratch, TableStore(spark, f"{scratch}/store{number}"))
        before = {name: state.table(name) for name in tree()}
        chain_tables.store_trees(state)
        draw = random.Random(1)
        rows = [(draw.choice([1, 4, 50]), 1002, "changed", T0)]
        state.store.write("chain_e", spark.createDataFrame(rows, before["chain_e"].schema), kind="upsert", key="id",
                          base=before["chain_e"])
        logs.append([tuple(r) for r in capture(state, before, "2024-05-01 00:00:00").collect()])
        assert capture(state, {name: state.table(name) for name in tree()}).count() == 0
    assert logs[0] == logs[1] and len(logs[0]) == 1
