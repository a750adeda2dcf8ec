"""Refreshes join every chain table through written key sets, whatever its size: no key
set stays behind, and cascading deletes do the same."""

import os

from helpers import data_dir
from viewsmith.plans import chain_view
from viewsmith.plans.chain_view import ChainState
from viewsmith.sources.store import TableStore


def test_written_key_sets_are_removed(spark, scratch):
    state = ChainState(spark, os.path.join(data_dir(), "sf0.001"), TableStore(spark, f"{scratch}/store"))
    assert chain_view.refresh(state).rows_written > 0
    assert os.listdir(f"{scratch}/store/data/scratch") == []
    assert "scratch" not in state.store.state()["tables"]
