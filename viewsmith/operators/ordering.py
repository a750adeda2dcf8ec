"""Ordering rows across the cluster: dense numbering and the first n rows.

Numbering uses no window over a single partition, so it holds at any data size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SORTED_AT_ONCE = 100_000  # rows that one task may sort
RANGES = 4096


def assign_sequence(df: DataFrame, order_cols: list[str], start: Column, name: str,
                    partitions: int) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, without a
    single-partition window.

    Rows are range-partitioned on the order columns; each partition's size gives
    its offset (one row per partition, so that small table is broadcast), and a
    row number within the partition completes the sequence. ``order_cols`` must
    identify rows uniquely for the numbering to be repeatable.

    Range bounds are sampled, and the sizes must describe the very partitions
    that are numbered. A shuffled input can arrive in a different order on each
    evaluation, and bounds are sampled anew, so the rows are checkpointed first (to the
    cluster's checkpoint folder).
    """
    ranged = (df.repartitionByRange(partitions, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_part", "_offset"))


def first_rows(df: DataFrame, column: str, n: int, also_by: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` rows with the smallest values of a BIGINT ``column`` without nulls; rows with
    equal values are ordered by ``also_by``.

    A task that sorts its rows for a limit reserves room for all ``n``. So a large ``n`` is
    first narrowed down: rows are counted per range of values, and again within the range
    in which the n-th row lies, until few enough rows are left to be sorted. All rows
    below that range belong to the result as they are.
    """
    order = [column, *also_by]
    if n <= SORTED_AT_ONCE:
        return df.orderBy(*order).limit(n)
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return df
    below, inside = 0, None
    while inside is None or inside > SORTED_AT_ONCE and low < high:
        width = (high - low) // RANGES + 1
        place = F.expr(f"(CAST(`{column}` AS DECIMAL(20,0)) - {low}BD) DIV {width}BD")
        counts = df.where(F.col(column).between(low, high)).groupBy(place.alias("place")).count().orderBy("place")
        for number, inside in counts.collect():  # at most RANGES rows
            if below + inside >= n:
                break
            below += inside
        else:
            return df  # there are fewer than n rows
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    within = df.where(F.col(column).between(low, high))
    if below + inside > n:
        within = within.orderBy(*order).limit(n - below)
    return df.where(F.col(column) < low).unionByName(within)


def lowest_distinct(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null values of a BIGINT ``column``.

    For an ``n`` that fits into one task, each partition keeps only its own ``n`` smallest distinct values (Arrow
    batches, a running numpy merge, memory bounded by ``n``), so at most ``n``
    values per partition reach the final merge: the whole column is never
    shuffled, and a value repeated by a large share of the rows costs nothing.
    """
    values = df.select(F.col(column).cast("bigint").alias(column)).where(F.col(column).isNotNull())
    if n > SORTED_AT_ONCE:
        return first_rows(values.distinct(), column, n)

    def keep_lowest(batches):
        best = np.empty(0, dtype=np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
            best = np.unique(np.concatenate([best, values]))[:n]
        yield pa.RecordBatch.from_arrays([pa.array(best, type=pa.int64())], names=[column])

    local = values.mapInArrow(keep_lowest, f"{column} bigint")
    return local.distinct().orderBy(column).limit(n)
