"""A busy row is refreshed once per burst, in whatever order and batches its entries arrive."""

import datetime as dt
import random

from helpers import write_tables
from test_chain_cases import tree
from viewsmith.model import CHANGE_TRIGGERS
from viewsmith.plans.chain_view import LOG_ACKS, ChainState
from viewsmith.sources.store import TableStore
from viewsmith.streaming import debounce


def at(minutes):
    return dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_a_busy_row_is_refreshed_once_per_burst(spark, scratch):
    # Leaf 1 changes every minute for 8 hours, and again after 61 quiet minutes; root 1 changes twice, an hour apart.
    times = [("chain_e", 1, i) for i in range(480)] + [("chain_e", 1, 540), ("chain_a", 1, 0), ("chain_a", 1, 60)]
    rows = [(i, table, pk, "UPDATE", at(minute), None, None) for i, (table, pk, minute) in enumerate(times)]
    random.Random(2).shuffle(rows)
    write_tables(spark, scratch, tree())
    state = ChainState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    log, checkpoint = f"{scratch}/change_triggers.parquet", f"{scratch}/checkpoint"
    for start in (0, 240):  # stopped in between
        part = rows[start:start + 240] + rows[:5] if start == 0 else rows[start:]
        spark.createDataFrame(part, CHANGE_TRIGGERS.schema).coalesce(1).write.mode("append").parquet(log)
        debounce.debounce(state, log, checkpoint, max_files_per_trigger=1)
    found = sorted((r.source_table, r.pk_id, r.entries, r.view_rows) for r in debounce.burst_report(state).collect())
    assert found == [("chain_a", 1, 2, 3), ("chain_e", 1, 1, 1), ("chain_e", 1, 480, 1)]
    assert sorted(r.e_id for r in state.view().collect()) == [1, 2, 3]
    acks = state.store.read(LOG_ACKS)
    assert acks.count() == acks.select("id").distinct().count() == len(rows)


def test_only_quiet_rows_are_refreshed(spark, scratch):
    write_tables(spark, scratch, tree())
    state = ChainState(spark, scratch, TableStore(spark, f"{scratch}/store"))
    entries = [(1, "chain_e", 1, at(0)), (2, "chain_e", 1, at(30)), (3, "chain_e", 2, at(31)), (4, "chain_e", 3, at(91))]
    state.store.write(debounce.SEEN, spark.createDataFrame(entries, debounce.SEEN_SCHEMA), kind="upsert", key="id")
    assert debounce.refresh_ended(state) == 2 and [r.e_id for r in state.view().collect()] == [1]
    assert debounce.refresh_ended(state) == 0
    assert debounce.refresh_ended(state, None) == 2 and state.view().count() == 3
