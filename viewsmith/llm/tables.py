"""Small helpers that the operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsmith.session import work_root

FREQUENT_KEYS = 100_000  # sent to every task at most


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation, and
    Spark knows the table's size when it plans the joins that follow.
    """
    path = f"{work_root(df.sparkSession)}/viewsmith/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``keyed``, which has one row for each key and in its column
    ``count`` how many of ``rows`` have that key. ``how`` is ``inner`` or ``left_semi``.

    Rows of a frequent key would all meet in one task. Fewer than :data:`FREQUENT_KEYS`
    keys can hold more than that part of all rows each, so these keys are sent to every
    task instead, and only rows of other keys are shuffled. Both sides are read more than
    once, so they should be written tables.
    """
    total, least = keyed.agg(F.sum(count), F.min(count)).first()
    limit = (total or 0) // FREQUENT_KEYS
    frequent = F.broadcast(keyed.where(F.col(count) > limit))
    found = rows.join(frequent, keys, how)
    if least is not None and least <= limit:
        others = rows.join(frequent.select(*keys), keys, "left_anti")
        found = found.unionByName(others.join(keyed.where(F.col(count) <= limit), keys, how))
    return found


def grouped(df: DataFrame, key: str) -> DataFrame:
    """``df`` with all rows of a key in one partition, one after the other."""
    return df.repartition(key).sortWithinPartitions(key)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from a partition that :func:`grouped` made: many small
    groups at once, or a large one. ``key`` is a BIGINT without nulls."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held[key].to_numpy()
        done = int(np.searchsorted(keys, keys[-1]))
        if done:
            yield held.slice(0, done)
            held = held.slice(done)
    if held is not None:
        yield held
