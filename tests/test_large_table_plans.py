"""With automatic broadcasts switched off, as when no join side is small, every
query must give the same answer through shuffled joins, and no plan may fall
back to a Cartesian product or a nested-loop join."""

import contextlib
import io
import os

import pytest

from helpers import assert_same, data_dir, duck
from test_queries_vs_sql import CASES

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def con():
    return duck(os.path.join(data_dir(), "sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffled_plans_match(no_broadcast, con, name):
    fn, sql, drop = CASES[name]
    df = fn(no_broadcast, os.path.join(data_dir(), "sf0.01"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    plan = buffer.getvalue()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_same(df, con, sql, drop)
