"""Chain view maintenance on a small hand-built tree (all rows made up for the test).

    a: 1, 2, 3
    b: 10->1, 11->1, 12->2
    c: 100->10, 101->11, 102->12
    d: 1000->100, 1001->101, 1002->102, 1003->102
    e: 1->1000, 2->1000, 3->1001, 4->1002
"""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import data_dir, write_tables
from viewsmith.plans import chain_tables, chain_view
from viewsmith.plans.chain_view import ChainState
from viewsmith.sources.store import TableStore

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 10, tzinfo=UTC)


def tree(a=None, b=None, c=None, d=None, e=None):
    return {
        "chain_a": a or [(i, f"a{i}", T0) for i in (1, 2, 3)],
        "chain_b": b or [(10, 1, "b10", T0), (11, 1, "b11", T0), (12, 2, "b12", T0)],
        "chain_c": c or [(100, 10, "c100", T0), (101, 11, "c101", T0), (102, 12, "c102", T0)],
        "chain_d": d or [(1000, 100, "d1000", T0), (1001, 101, "d1001", T0), (1002, 102, "d1002", T0),
                         (1003, 102, "d1003", T0)],
        "chain_e": e or [(1, 1000, "e1", T0), (2, 1000, "e2", T0), (3, 1001, "e3", T0), (4, 1002, "e4", T0)],
    }


def log_rows(*entries):
    return [(i + 1, table, pk, "UPDATE", T0, None, None) for i, (table, pk) in enumerate(entries)]


def setup(spark, folder, entries, **tables):
    write_tables(spark, folder, {**tree(**tables), "change_triggers": log_rows(*entries)})
    state = ChainState(spark, folder, TableStore(spark, f"{folder}/store"))
    chain_view.rebuild(state, "2024-04-01 00:00:00")
    return state


def ids(df, col="e_id"):
    return sorted(r[0] for r in df.select(col).collect())


CASES = [
    ([("chain_a", 1)], [1, 2, 3]),
    ([("chain_b", 11), ("chain_c", 102)], [3, 4]),
    ([("chain_a", 3), ("chain_d", 1003)], []),
    ([("chain_e", 99)], []),
    ([("chain_a", 1), ("chain_b", 10), ("chain_e", 1)], [1, 2, 3]),
]


@pytest.mark.parametrize("entries,expected", CASES)
def test_refresh_recomputes_only_impacted_leaves(spark, scratch, entries, expected):
    state = setup(spark, scratch, entries)
    step = chain_view.refresh(state, run_ts="2024-05-01 00:00:00")
    assert step.entries == len(entries)
    assert ids(step.result) == expected
    assert step.rows_written == len(expected)
    # every entry is acknowledged, including those that impact nothing
    assert state.pending().count() == 0
    view = {r.e_id: r.synced_at for r in state.view().collect()}
    assert len(view) == 4
    for e_id, synced in view.items():
        refreshed = synced == dt.datetime(2024, 5, 1)
        assert refreshed == (e_id in expected)


def test_moving_a_branch_to_another_root(spark, scratch):
    moved = [(10, 1, "b10", T0), (11, 2, "b11", T0), (12, 2, "b12", T0)]
    state = setup(spark, scratch, [("chain_b", 11)], b=moved)
    chain_view.refresh(state, run_ts="2024-05-01 00:00:00")
    row = state.view().where(F.col("e_id") == 3).collect()[0]
    assert row.a_id == 2 and row.b_id == 11


def test_inserted_leaf_is_added(spark, scratch):
    leaves = tree()["chain_e"] + [(5, 1003, "e5", T0)]
    state = setup(spark, scratch, [("chain_e", 5)], e=leaves)
    assert state.view().count() == 5  # the rebuild already sees it
    step = chain_view.refresh(state, run_ts="2024-05-01 00:00:00")
    assert ids(step.result) == [5]


def test_unknown_table_names_impact_nothing(spark, scratch):
    state = setup(spark, scratch, [("CHAIN_A", 1), ("chain_a ", 1), ("chain_x", 1)])
    step = chain_view.refresh(state, run_ts="2024-05-01 00:00:00")
    assert step.entries == 3 and step.rows_written == 0
    assert state.pending().count() == 0


def test_cascade_delete_leaves_view_until_rebuild(spark, scratch):
    state = setup(spark, scratch, [])
    targets = spark.createDataFrame([("chain_a", 2)], "table_name string, id bigint")
    removed = chain_tables.delete_cascade(state, targets)
    got = sorted((r.table_name, r.id) for r in removed.collect())
    assert got == [("chain_a", 2), ("chain_b", 12), ("chain_c", 102), ("chain_d", 1002),
                   ("chain_d", 1003), ("chain_e", 4)]
    assert ids(state.table("chain_e"), "id") == [1, 2, 3]
    assert ids(state.view()) == [1, 2, 3, 4]  # deletes do not reach the view
    chain_view.rebuild(state, "2024-05-02 00:00:00")
    assert ids(state.view()) == [1, 2, 3]


def test_failed_refresh_changes_nothing(spark, scratch, monkeypatch):
    state = setup(spark, scratch, [("chain_a", 1)])
    before = sorted(state.view().collect())
    original = TableStore.stage

    def failing(self, table, df, *args, **kwargs):
        if table == chain_view.VIEW:
            raise RuntimeError("disk full")
        return original(self, table, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "stage", failing)
    with pytest.raises(RuntimeError):
        chain_view.refresh(state, run_ts="2024-05-01 00:00:00")
    monkeypatch.setattr(TableStore, "stage", original)
    assert state.pending().count() == 1
    assert sorted(state.view().collect()) == before
    assert chain_view.refresh(state, run_ts="2024-05-01 00:00:00").entries == 1


def test_no_pending_entries(spark, scratch):
    state = setup(spark, scratch, [])
    assert chain_view.refresh(state).entries == 0
    assert chain_view.drain(state).entries == 0


def test_drain_works_in_batches_and_equals_one_large_batch(spark, scratch):
    entries = [("chain_e", 1), ("chain_b", 12), ("chain_e", 1), ("chain_d", 1001), ("chain_x", 5),
               ("chain_a", 3), ("chain_c", 100)]
    write_tables(spark, scratch, {**tree(), "change_triggers": log_rows(*entries)})
    batched = ChainState(spark, scratch, TableStore(spark, f"{scratch}/batched"))
    drained = chain_view.drain(batched, batch_size=2, run_ts="2024-05-01 00:00:00")
    assert drained.details["batches"] == [(2, 2), (2, 2), (2, 0), (1, 2)] and drained.entries == 7
    once = ChainState(spark, scratch, TableStore(spark, f"{scratch}/once"))
    assert sorted(drained.result.collect()) == sorted(chain_view.drain(once, 100, "2024-05-01 00:00:00").result.collect())
    view = sorted(batched.view().collect())
    assert view == sorted(once.view().collect())
    chain_view.compact(batched)
    assert sorted(batched.view().collect()) == view and batched.pending().count() == 0
    assert batched.acks().count() == 0 and batched.log().where("processed_at is not null").count() == 7
    assert batched.log().where(F.col("processed_at").isNull()).count() == 0


def test_updates_then_drain_equal_a_rebuild(spark):
    import os
    folder = os.path.join(data_dir(), "sf0.01")
    state = ChainState(spark, folder, TableStore.fresh(spark, "invariant"))
    chain_view.rebuild(state, "2024-05-01 00:00:00")
    changed = chain_tables.apply_updates(state, batch_size=1000, run_ts="2024-05-02 00:00:00")
    assert changed.count() > 0
    chain_view.drain(state, run_ts="2024-05-03 00:00:00")
    assert state.pending().count() == 0
    fresh = ChainState(spark, folder, state.store)
    rebuilt = chain_view.view_rows(fresh, "2024-05-04 00:00:00").drop("synced_at")
    maintained = state.view().drop("synced_at")
    assert maintained.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(maintained).count() == 0


def test_catch_up_rebuilds_when_most_of_the_view_is_touched(spark, scratch):
    state = setup(spark, scratch, [("chain_a", 1), ("chain_a", 2)])
    run = chain_view.catch_up(state, 0.5, run_ts="2024-05-01 00:00:00")
    assert run.details["rebuilt"] and run.entries == 2
    assert state.pending().count() == 0
    assert {r.synced_at for r in state.view().collect()} == {dt.datetime(2024, 5, 1)}


def test_catch_up_drains_a_small_backlog(spark, scratch):
    state = setup(spark, scratch, [("chain_e", 4)])
    run = chain_view.catch_up(state, 0.5, run_ts="2024-05-01 00:00:00")
    assert not run.details["rebuilt"] and run.rows_written == 1
    assert ids(run.result.where(F.col("synced_at") == F.lit("2024-05-01").cast("timestamp"))) == [4]


ENTRY = st.tuples(st.sampled_from(["chain_a", "chain_b", "chain_c", "chain_d", "chain_e", "Chain_E"]),
                  st.sampled_from([1, 2, 3, 10, 11, 12, 100, 101, 102, 1000, 1001, 1002, 1003, 4, 99]))


@settings(max_examples=3, deadline=None)
@given(st.lists(ENTRY, min_size=1, max_size=8), st.integers(min_value=3, max_value=5))
def test_batch_size_and_order_do_not_change_the_view(spark, entries, batch_size):
    import tempfile
    folder = tempfile.mkdtemp(prefix="viewsmith-prop-")
    write_tables(spark, folder, {**tree(), "change_triggers": log_rows(*entries)})
    looped = ChainState(spark, folder, TableStore(spark, f"{folder}/loop"))
    chain_view.drain(looped, batch_size=batch_size, run_ts="2024-05-01 00:00:00")
    write_tables(spark, f"{folder}/rev", {**tree(), "change_triggers": log_rows(*reversed(entries))})
    once = ChainState(spark, f"{folder}/rev", TableStore(spark, f"{folder}/once"))
    chain_view.drain(once, batch_size=100, run_ts="2024-05-01 00:00:00")
    assert sorted(looped.view().collect()) == sorted(once.view().collect())


def test_audit_finds_stale_then_nothing_then_extra(spark, scratch):
    state = setup(spark, scratch, [])
    rows = spark.createDataFrame([(2, 1000, "e2 changed")], "id bigint, d_id bigint, value_e string")
    chain_tables.write_rows(state, "chain_e", rows, run_ts="2024-04-02 00:00:00")
    assert sorted(tuple(r) for r in chain_view.audit(state).collect()) == [(2, "stale")]
    chain_view.drain(state, run_ts="2024-04-03 00:00:00")
    assert chain_view.audit(state).count() == 0
    targets = spark.createDataFrame([("chain_a", 2)], "table_name string, id bigint")
    chain_tables.delete_cascade(state, targets)
    assert sorted(tuple(r) for r in chain_view.audit(state).collect()) == [(4, "extra")]


def test_updates_write_snapshots(spark, scratch):
    state = setup(spark, scratch, [("chain_e", 1), ("chain_e", 1), ("chain_b", 99)])
    changed = chain_tables.apply_updates(state, run_ts="2024-05-01 00:00:00").collect()
    assert [(r.id, r.old_value, r.new_value) for r in changed] == [(1, "e1", "chain_e_1_u2")]
    tables = state.store.state()["tables"]
    assert tables["chain_e"]["whole"] and len(tables["chain_e"]["parts"]) == 1 and "chain_b" not in tables
    assert {r.id: r.value_e for r in state.table("chain_e").collect()} == {1: "chain_e_1_u2", 2: "e2", 3: "e3", 4: "e4"}


def test_repair_changes_only_rows_that_differ(spark, scratch):
    state = setup(spark, scratch, [])
    chain_tables.delete_cascade(state, spark.createDataFrame([("chain_e", 4)], "table_name string, id bigint"))
    rows = spark.createDataFrame([(2, 1000, "E2"), (5, 1003, "e5")], "id bigint, d_id bigint, value_e string")
    chain_tables.write_rows(state, "chain_e", rows, run_ts="2024-04-02 00:00:00")
    done = chain_view.repair(state, "2024-05-01 00:00:00")
    assert done.details == {"added": 1, "replaced": 1, "removed": 1}
    assert {r.e_id: r.synced_at.month for r in done.result.collect()} == {1: 4, 2: 5, 3: 4, 5: 5}
    version = state.store.state()["version"]
    again = chain_view.repair(state, "2024-05-02 00:00:00")
    assert again.rows_written == 0 and state.store.state()["version"] == version


def test_status_of_a_running_view_over_tables_loaded_elsewhere(spark, scratch):
    write_tables(spark, scratch, {**tree(), "change_triggers": log_rows(("chain_e", 1), ("chain_e", 2), ("chain_b", 12))})
    loaded = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in (*tree(), "change_triggers")}
    state = ChainState(spark, loaded, TableStore(spark, f"{scratch}/store"))
    chain_view.refresh(state, batch_size=2)
    counts = {r.table_name: (r.row_count, r.pending) for r in chain_view.status(state).collect()}
    assert counts["mv_joined"] == (2, None) and counts["change_triggers"] == (3, 1) and counts["chain_d"] == (4, None)


def test_a_loaded_batch_is_linked_logged_and_reaches_the_view(spark, scratch):
    state = setup(spark, scratch, [("chain_e", 1)])
    # made-up batch: one new chain from root to leaf, and a second leaf
    schema = "source_table string, key bigint, parent_key bigint, value string"
    batch = [("chain_a", 7, None, "a"), ("chain_b", 5, 7, "b"), ("chain_c", 1, 5, "c"), ("chain_d", 1, 1, "d"),
             ("chain_e", 9, 1, "second"), ("chain_e", 2, 1, "first")]
    loaded = chain_tables.load_batch(state, spark.createDataFrame(batch, schema)).collect()
    assert sorted((r.source_table, r.id, r.parent_id, r.value, r.entry_id) for r in loaded if r.parent_id) == [
        ("chain_b", 13, 4, "b", 3), ("chain_c", 103, 13, "c", 4), ("chain_d", 1004, 103, "d", 5),
        ("chain_e", 5, 1004, "first", 6), ("chain_e", 6, 1004, "second", 7)]
    chain_view.drain(state)
    assert ids(state.view()) == [1, 2, 3, 4, 5, 6]
    version = state.store.state()["version"]
    with pytest.raises(ValueError):
        chain_tables.load_batch(state, spark.createDataFrame([("chain_b", 1, 50, "lost")], schema))
    assert state.store.state()["version"] == version
