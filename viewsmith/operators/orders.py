"""The order model: order lines denormalized with their order, customer and product.

Join order is chosen for skew. A few customers place a large share of orders and
a few products appear on a large share of lines, so the joins on those keys are
done on the smaller side first: orders join customers (hot customer keys meet
only orders), lines join products (a reference table that stays small), and the
two meet on ``order_id``, which has at most a handful of lines per key. Adaptive
execution splits any partition that still comes out skewed. Inner joins drop
null keys before the shuffle, so null foreign keys never gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsmith.functions.columns import EPOCH, as_double, latest_time, whole_seconds
from viewsmith.model import (TARGET_COLUMNS, TARGET_DEFAULTS, TARGET_NOT_NULL, TARGET_UINT32,
                             UINT32_MAX)

SOURCE_TIMES = {"shop_orders": "_uo", "customers": "_uc", "products": "_up", "order_items": "_ui"}


def _sides(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame):
    i = items.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "price",
                     F.col("updated_at").alias("_ui"))
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "created_at",
                      F.col("updated_at").alias("_uo"))
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "city",
                         F.col("updated_at").alias("_uc"))
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category",
                        F.col("updated_at").alias("_up"))
    return o, c, i, p


def order_lines(orders: DataFrame, customers: DataFrame, items: DataFrame,
                products: DataFrame) -> DataFrame:
    """Every line whose order, customer and product all resolve, with the four
    source ``updated_at`` values kept as ``_uo``, ``_uc``, ``_up``, ``_ui``."""
    o, c, i, p = _sides(orders, customers, items, products)
    order_customer = o.join(c, "customer_id")
    line_product = i.join(p, "product_id")
    return line_product.join(order_customer, "order_id")


def order_denormalize(orders: DataFrame, customers: DataFrame, items: DataFrame,
                      products: DataFrame) -> DataFrame:
    """One row per resolvable line; ``updated_at`` is the latest non-null source time."""
    lines = order_lines(orders, customers, items, products)
    return lines.select(
        "item_id", "order_id", "customer_id", "product_id", "customer_name", "city", "product_name",
        "category", "quantity", "price", "created_at",
        latest_time("_uo", "_uc", "_up", "_ui").alias("updated_at"))


def changed_items(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                  changed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lines that changed themselves, or whose order, order's customer or product did.

    ``changed`` keeps the changed rows of a table. Each step is a semi-join on keys, which
    leaves null keys out before the shuffle and which adaptive execution can split on a
    hot key. Line and order ids are unique.
    """
    touched_orders = changed(orders).select("id").unionByName(
        orders.join(changed(customers).select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .select("id"))
    return (changed(items).select(*items.columns)
            .unionByName(items.join(touched_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
            .unionByName(items.join(changed(products).select(F.col("id").alias("product_id")), "product_id",
                                    "left_semi"))
            .dropDuplicates(["id"]))


def lines_for_items(orders: DataFrame, customers: DataFrame, items: DataFrame,
                    products: DataFrame) -> DataFrame:
    """:func:`order_lines` for a small set of lines: only the orders, customers
    and products those lines reference take part in the joins, each narrowed by
    a semi-join against the lines' keys, so no large table is shuffled whole."""
    needed_orders = orders.join(items.select(F.col("order_id").alias("id")), "id", "left_semi")
    needed_customers = customers.join(needed_orders.select(F.col("customer_id").alias("id")), "id",
                                      "left_semi")
    needed_products = products.join(items.select(F.col("product_id").alias("id")), "id", "left_semi")
    return order_lines(needed_orders, needed_customers, items, needed_products)


def sync_lines(lines: DataFrame, mark: Column) -> DataFrame:
    """Joined lines where any of the four source times is strictly after ``mark`` (a null
    time never is). Adds ``_changed_at``, the latest of them."""
    changed_at = latest_time("_uo", "_uc", "_up", "_ui")
    return lines.withColumn("_changed_at", changed_at).where(F.col("_changed_at") > mark)


def to_target(lines: DataFrame, run_id: Column, synced_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project joined lines onto the analytics target's columns and types:
    quantity as BIGINT, price as DOUBLE, creation time cut to whole seconds.
    Columns named in ``keep`` are carried along after the target's."""
    return lines.select(
        run_id.cast("bigint").alias("run_id"), "item_id", "order_id", "customer_name", "city",
        "product_name", "category", F.col("quantity").cast("bigint").alias("quantity"),
        as_double("price").alias("price"), whole_seconds("created_at").alias("created_at"),
        synced_at.alias("synced_at"), *keep,
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the highest ``order`` values for each key.

    ``max_by`` is a partial aggregate: each partition keeps one row per key
    before the shuffle, so a key with many copies never lands in one task whole.
    """
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def compact_target(target: DataFrame) -> DataFrame:
    """One row per order line: its row from the latest sync run."""
    return latest_per_key(target, ["item_id"], ["run_id"]).select(*TARGET_COLUMNS)


def keyed_upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Rows of ``delta`` replace target rows with the same key entirely; new keys
    are added and other target rows stay as they are."""
    kept = target.join(delta.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(delta)


def target_type_violations(lines: DataFrame) -> DataFrame:
    """``(item_id, column_name, rule)`` for values the target cannot store: a null
    in a NOT NULL column, or an unsigned 32-bit column out of range."""
    checks, failing = [], []
    for name in TARGET_NOT_NULL:
        broken = F.col(name).isNull()
        rule = F.when(F.col(name).isNull(), F.lit("null"))
        if name in TARGET_UINT32:
            out_of_range = (F.col(name) < 0) | (F.col(name) > F.lit(UINT32_MAX))
            rule = rule.when(out_of_range, F.lit("range"))
            broken = broken | out_of_range
        failing.append(broken)
        checks.append(F.struct(F.lit(name).alias("column_name"), rule.alias("rule")))
    any_failure = failing[0]
    for cond in failing[1:]:
        any_failure = any_failure | cond
    # Only failing lines are exploded into one row per check.
    return (lines.where(any_failure).select("item_id", F.explode(F.array(*checks)).alias("_c"))
            .select("item_id", "_c.column_name", "_c.rule")
            .where(F.col("rule").isNotNull()))


def unjoined_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                    products: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Why each line misses the denormalized result, plus orders without lines.

    Reasons are tried in order along the join path. Only the distinct customer and product
    keys that lead nowhere are looked up, in hash tables, so a hot key needs no memory.
    Lines and orders then meet in a single join, whose tasks sort about ``rows_per_task``
    rows each. Lines without an order key take no part in it.
    """
    def with_missing(rows: DataFrame, key: str, table: DataFrame, flag: str) -> DataFrame:
        missing = (rows.select(key).where(F.col(key).isNotNull()).distinct()
                   .join(table.select(F.col("id").alias(key)), key, "left_anti").withColumn(flag, F.lit(True)))
        return rows.join(missing.hint("shuffle_hash"), key, "left")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, "order_id") if tasks > 1 else rows

    tasks = -(-(orders.count() + items.count()) // rows_per_task)
    lines = items.select("id", "order_id", "product_id")
    known = with_missing(orders.select(F.col("id").alias("order_id"), "customer_id"), "customer_id", customers,
                         "_no_customer").withColumn("_order", F.lit(True))
    keyed = with_missing(lines.where(F.col("order_id").isNotNull()), "product_id", products, "_no_product")
    met = dealt(keyed).join(dealt(known), "order_id", "full")
    of_order = F.col("id").isNull()
    reason = (F.when(of_order, "no_items").when(F.col("_order").isNull(), "missing_order")
              .when(F.col("customer_id").isNull(), "null_customer").when(F.col("_no_customer"), "missing_customer")
              .when(F.col("product_id").isNull(), "null_product").when(F.col("_no_product"), "missing_product"))
    found = met.select(F.when(of_order, "shop_orders").otherwise("order_items").alias("table_name"),
                       F.coalesce("id", "order_id").alias("id"), reason.alias("reason")).where("reason IS NOT NULL")
    return found.unionByName(lines.where(F.col("order_id").isNull()).select(
        F.lit("order_items").alias("table_name"), "id", F.lit("null_order").alias("reason")))


def with_target_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls by the values the target stores for missing data."""
    out = []
    for name in df.columns:
        if name in TARGET_DEFAULTS:
            default = F.lit(TARGET_DEFAULTS[name])
            if name == "created_at":
                default = F.lit(EPOCH).cast("timestamp_ntz")
            out.append(F.coalesce(F.col(name), default.cast(df.schema[name].dataType)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def analytics_drift(current: DataFrame, target: DataFrame) -> DataFrame:
    """``(item_id, status)``: lines missing from the target, extra in it, or stale.

    ``current`` is the denormalized lines in target form, ``target`` the compacted
    target. Source nulls compare equal to the target's stored defaults; text
    compares exactly.
    """
    compared = ["order_id", "customer_name", "city", "product_name", "category", "quantity",
                "price", "created_at"]
    cur = with_target_defaults(current.select("item_id", *compared)).select(
        "item_id", F.struct(*compared).alias("_cur"))
    tgt = target.select("item_id", F.struct(*compared).alias("_tgt"))
    joined = cur.join(tgt, "item_id", "full")
    status = (F.when(F.col("_tgt").isNull(), F.lit("missing"))
              .when(F.col("_cur").isNull(), F.lit("extra"))
              .when(~F.col("_cur").eqNullSafe(F.col("_tgt")), F.lit("stale")))
    return joined.select("item_id", status.alias("status")).where(F.col("status").isNotNull())


def sync_run_counts(target: DataFrame) -> DataFrame:
    """Per sync run: rows delivered, distinct lines, repeats, first and last sync time."""
    return target.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("items"),
        F.min("synced_at").alias("first_synced_at"),
        F.max("synced_at").alias("last_synced_at"),
    ).select("run_id", "rows", "items", (F.col("rows") - F.col("items")).alias("repeats"),
             "first_synced_at", "last_synced_at")


def sales_report(target: DataFrame) -> DataFrame:
    """Lines, distinct orders, quantity and revenue of the compacted target by month, city and
    category, with subtotals by month and city, by month, and in all. In the first three
    columns null stands for all; the target itself holds no nulls."""
    sold = target.select(F.trunc("created_at", "month").alias("month"), "city", "category", "order_id", "quantity",
                         (F.col("quantity") * F.col("price")).alias("revenue"))
    return sold.rollup("month", "city", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def sync_delta_by_source(lines: DataFrame, mark: Column) -> DataFrame:
    """How many lines of a sync each source's changes triggered, and the total.

    ``lines`` are :func:`sync_lines` output (with the four source times). One
    aggregation pass computes all five counts.
    """
    counts = [F.count(F.when(F.col(col) > mark, F.lit(1))).alias(name) for name, col in SOURCE_TIMES.items()]
    totals = lines.agg(*counts, F.count(F.lit(1)).alias("any"))
    names = list(SOURCE_TIMES) + ["any"]
    stacked = F.array(*[F.struct(F.lit(n).alias("source_table"), F.col(f"`{n}`").alias("rows"))
                        for n in names])
    return totals.select(F.explode(stacked).alias("_s")).select("_s.source_table", "_s.rows")


def line_history(target: DataFrame) -> DataFrame:
    """One row per version of each order line, with the runs and the time it held.

    A version is an unbroken stretch of deliveries with equal values. All windows share
    one partitioning, and an item has at most one delivery per run.
    """
    values = [c for c in TARGET_COLUMNS if c not in ("run_id", "item_id", "synced_at")]
    item = Window.partitionBy("item_id")
    by_run = item.orderBy("run_id")
    version = F.struct(*values)
    deliveries = target.dropDuplicates(["item_id", "run_id"]).select(
        "*", F.lag("run_id").over(by_run).alias("_run_before"), F.lag(version).over(by_run).alias("_before"),
        F.max("run_id").over(item).alias("_newest"))
    starts = deliveries.where(F.col("_run_before").isNull() | ~F.col("_before").eqNullSafe(version))
    return starts.select(
        "item_id", F.col("run_id").alias("first_run"),
        F.coalesce(F.lead("_run_before").over(by_run), "_newest").alias("last_run"),
        F.col("synced_at").alias("valid_from"), F.lead("synced_at").over(by_run).alias("valid_to"), *values)


def skipped_times(times: DataFrame, marks: DataFrame) -> DataFrame:
    """``(run_id, updated_at)`` for each distinct time in ``times`` that a sync run skipped:
    later than its ``run_at``, when it read, and not later than the ``mark`` it saved.

    Runs meet the times of the hours that their gap covers, so no run is compared with
    every row.
    """
    def hour(column: str) -> Column:
        return F.substring(F.col(column).cast("string"), 1, 13)

    first = F.to_timestamp_ntz(F.concat(hour("run_at"), F.lit(":00:00")))
    gaps = marks.where(F.col("mark") > F.col("run_at")).select(
        "run_id", "run_at", "mark", F.explode(F.sequence(first, "mark", F.expr("INTERVAL 1 HOUR"))).alias("_from"))
    times = times.select("updated_at").where(F.col("updated_at").isNotNull()).distinct()
    return (times.withColumn("_hour", hour("updated_at"))
            .join(gaps.withColumn("_hour", hour("_from")), "_hour")
            .where((F.col("updated_at") > F.col("run_at")) & (F.col("updated_at") <= F.col("mark")))
            .select("run_id", "updated_at"))


def sync_mark_history(marks: DataFrame, target: DataFrame, times: DataFrame) -> DataFrame:
    """Per sync run: where it started, what it saved and delivered, and how far back the
    source changes reach that it skipped, in seconds.

    ``marks`` has one row per run, few enough for one window over all of them.
    """
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    delivered = target.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    skipped = skipped_times(times, marks).groupBy("run_id").agg(F.min("updated_at").alias("_skipped"))
    gap = (F.col("mark") - F.col("_skipped")).cast("interval second").cast("decimal(20,6)").cast("double")
    started = F.coalesce(F.last("mark", ignorenulls=True).over(earlier), F.lit(EPOCH).cast("timestamp_ntz"))
    return (marks.withColumn("from_mark", started)
            .join(delivered, "run_id", "left").join(skipped, "run_id", "left")
            .select("run_id", "run_at", "from_mark", "mark", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce(gap, F.lit(0.0)).alias("largest_gap")))
