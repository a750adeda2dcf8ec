"""Which change times the sync has covered, as ranges in place of a single mark.

A run reads what changed after the mark it starts from, and nothing after the moment it
reads. Where the next mark is later than that moment, changes in between are skipped for
good, and a single mark does not show it. Ranges do: what no run covered is a gap, whose
changes :func:`deliver_gaps` appends to the target once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewsmith.functions.columns import EPOCH, now_text, run_stamp_ntz
from viewsmith.operators import orders as ops
from viewsmith.plans.order_sync import (MARK_HISTORY_SQL, REPLAY_RUN_TS, TARGET, OrderState, lines_of_changes)
from viewsmith.sources.store import TableStore

DELIVERED = "delivered_gaps"
TABLES = ("shop_orders", "customers", "order_items", "products")


def run_ranges(marks: DataFrame) -> DataFrame:
    """``(range_from, range_to]`` that each sync run covered; runs are few, one row each."""
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.last("mark", ignorenulls=True).over(earlier), F.lit(EPOCH).cast("timestamp_ntz"))
    return marks.select(start.alias("range_from"), F.col("run_at").alias("range_to")).where("range_to > range_from")


def coverage(ranges: DataFrame) -> DataFrame:
    """``ranges`` joined where they touch or overlap (``covered``), and the gaps between them, from
    1970 on; the last gap is open."""
    begin = F.lit(EPOCH).cast("timestamp_ntz")
    order = Window.orderBy("range_from", "range_to")
    reached = F.max("range_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.where(F.col("range_to") > begin).select(
        F.greatest("range_from", begin).alias("range_from"), "range_to").withColumn("reached", reached)
    joined = (marked.withColumn("part", F.count(F.when(F.col("reached").isNull() | (F.col("range_from") > F.col("reached")), 1))
                                .over(order))
              .groupBy("part").agg(F.min("range_from").alias("range_from"), F.max("range_to").alias("range_to")))
    before = F.coalesce(F.lag("range_to").over(Window.orderBy("range_from")), begin)
    gaps = joined.select(before.alias("gap_from"), F.col("range_from").alias("gap_to")).where("gap_to > gap_from")
    last = joined.agg(F.coalesce(F.max("range_to"), begin).alias("range_from"))
    return (joined.select("range_from", "range_to", F.lit(True).alias("covered"))
            .unionByName(gaps.select(F.col("gap_from").alias("range_from"), F.col("gap_to").alias("range_to"),
                                     F.lit(False).alias("covered")))
            .unionByName(last.select("range_from", F.lit(None).cast("timestamp_ntz").alias("range_to"),
                                     F.lit(False).alias("covered"))))


def times_in(times: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of ``times`` (with ``updated_at``) with the range they lie in. Ranges meet the times
    of the days that they reach over, so no range is compared with every row."""
    latest = times.agg(F.max("updated_at")).scalar()
    last = F.greatest("range_from", F.least(F.coalesce("range_to", latest), latest))
    days = ranges.withColumn("_day", F.explode(F.sequence(F.to_date("range_from"), F.to_date(last))))
    return (times.where(F.col("updated_at") > F.lit(EPOCH).cast("timestamp_ntz")).withColumn("_day", F.to_date("updated_at"))
            .join(days, "_day").where((F.col("updated_at") > F.col("range_from")) &
                                      (F.col("range_to").isNull() | (F.col("updated_at") <= F.col("range_to")))).drop("_day"))


def range_changes(tables: dict[str, DataFrame], ranges: DataFrame) -> DataFrame:
    """For each table and range, how many of the table's rows changed in it."""
    times = reduce(DataFrame.unionByName, [
        table.groupBy("updated_at").agg(F.count("*").alias("n")).withColumn("source_table", F.lit(name))
        for name, table in tables.items()])
    counts = times_in(times, ranges).groupBy("source_table", "range_from").agg(F.sum("n").alias("changes"))
    every = ranges.withColumn("source_table", F.explode(F.array(*map(F.lit, tables))))
    return every.join(counts, ["source_table", "range_from"], "left").select(
        "source_table", "range_from", "range_to", "covered", F.coalesce("changes", F.lit(0)).alias("changes"))


def deliver_gaps(state: OrderState, run_ts: str | None = None) -> int:
    """Append every order line with a source change in a gap to the target, and record the
    gaps as covered up to ``run_ts``, in one commit; returns the lines appended."""
    store, run_ts, run_id = state.store, run_ts or now_text(), state.next_run_id()
    ranges = run_ranges(state.sources["sync_marks"])
    if store.has(DELIVERED):
        ranges = ranges.unionByName(store.read(DELIVERED))
    with store.scratch() as written:
        gaps = written(coverage(ranges).where("NOT covered AND (range_to IS NULL OR range_to > range_from)").select(
            "range_from", F.coalesce("range_to", run_stamp_ntz(run_ts)).alias("range_to")).where("range_to > range_from"))

        def changed(table: DataFrame) -> DataFrame:
            times = times_in(table.select("updated_at").distinct(), gaps).select("updated_at")
            return table.join(times, "updated_at", "left_semi")

        rows = ops.to_target(lines_of_changes(state, changed, written), F.lit(run_id), run_stamp_ntz(run_ts))
        lines = store.stage(TARGET, rows, kind="append")
        store.commit([*([lines] if lines.rows else []), store.stage(DELIVERED, gaps, kind="append")],
                     properties={"sync_run_id": run_id})
    return lines.rows


def source_marks(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Deliver what the folder's sync runs skipped; returns the ranges they covered and the
    gaps they left in each source table, with the number of changes in each."""
    state = OrderState(spark, folder, store or TableStore.fresh(spark, "source_marks"), given_target=True)
    report = state.store.stage("source_ranges", range_changes(
        {name: state.sources[name] for name in TABLES}, coverage(run_ranges(state.sources["sync_marks"]))), kind="append")
    deliver_gaps(state, REPLAY_RUN_TS)
    return state.store.read_staged(report)


COVERED_TIMES_SQL = f"""
WITH runs AS (SELECT from_mark AS low, run_at AS high FROM ({MARK_HISTORY_SQL}) WHERE run_at > from_mark),
points AS (SELECT low AS p FROM runs UNION SELECT high FROM runs UNION SELECT TIMESTAMP '{EPOCH}'),
steps AS (SELECT p, lead(p) OVER (ORDER BY p) AS q FROM points),
known AS (SELECT p, q, q IS NOT NULL AND EXISTS (SELECT 1 FROM runs WHERE low <= p AND high >= q) AS covered FROM steps),
turns AS (SELECT *, CASE WHEN covered IS DISTINCT FROM lag(covered) OVER (ORDER BY p) THEN 1 ELSE 0 END AS new FROM known),
parts AS (SELECT *, sum(new) OVER (ORDER BY p) AS part FROM turns),
ranges AS (SELECT min(p) AS range_from, max_by(coalesce(q, TIMESTAMP '9999-01-01'), p) AS range_to, any_value(covered) AS covered
           FROM parts GROUP BY part),
times AS ({" UNION ALL ".join(f"SELECT '{name}' AS source_table, updated_at AS t FROM {name}" for name in TABLES)})
SELECT s.source_table, range_from, nullif(range_to, TIMESTAMP '9999-01-01') AS range_to, covered,
       (SELECT count(*) FROM times t WHERE t.source_table = s.source_table AND t.t > range_from AND t.t <= range_to) AS changes
FROM ranges, (SELECT DISTINCT source_table FROM times) s
"""
