"""Generate the models' source tables on the cluster, for load tests.

Rows are derived from ``spark.range`` with seeded hashes, so generation is
parallel, repeatable and needs no driver-side data. Every generated parent gets
all of its children, and every foreign key points at an existing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.functions.columns import change_label, run_stamp_ntz, run_stamp_utc

# Word lists for generated names and cities (made up for load tests).
FIRST_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ivo", "Jonas",
               "Kaia", "Luca", "Mina", "Nils", "Oona", "Pavel", "Rosa", "Sami", "Tomas", "Vera"]
LAST_NAMES = ["Adler", "Berg", "Costa", "Duval", "Eriksen", "Fontaine", "Gruber", "Horvat", "Ibarra",
              "Jansen", "Kowal", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quinn", "Rossi"]
CITIES = ["Aarhus", "Bilbao", "Cork", "Dresden", "Eindhoven", "Florence", "Graz", "Haarlem", "Izmir",
          "Jena", "Krakow", "Lille", "Malmo", "Nantes", "Oulu", "Porto", "Riga", "Split", "Turku"]
PRODUCT_WORDS = ["lamp", "kettle", "jacket", "apple", "racket", "router", "scarf", "bread", "helmet",
                 "blender", "boots", "cheese", "skates", "monitor", "gloves", "coffee", "tent", "phone"]
# The four product categories.
CATEGORIES = ["tech", "fashion", "food", "sports"]


def _pick(words: list[str], seed: int, *cols: Column) -> Column:
    index = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(len(words))) + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int"))


def _uniform(seed: int, low: int, high: int, *cols: Column) -> Column:
    """An integer from ``low`` to ``high`` inclusive."""
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(high - low + 1)) + low).cast("int")


def generate_orders(spark: SparkSession, total: int, run_ts: str, seed: int = 1,
                    partitions: int | None = None) -> dict[str, DataFrame]:
    """``total`` customers, products and orders, and 1 to 5 lines per order with
    quantity 1 to 10 and price 10.00 to 500.00; all ``updated_at`` = ``run_ts``."""
    stamp = run_stamp_ntz(run_ts)
    ids = spark.range(1, total + 1, numPartitions=partitions).select(F.col("id"))
    i = F.col("id")
    customers = ids.select(i.alias("id"), F.concat_ws(" ", _pick(FIRST_NAMES, seed, i),
                                                     _pick(LAST_NAMES, seed + 1, i)).alias("name"),
                           _pick(CITIES, seed + 2, i).alias("city"), stamp.alias("updated_at"))
    products = ids.select(i.alias("id"), _pick(PRODUCT_WORDS, seed + 3, i).alias("name"),
                          _pick(CATEGORIES, seed + 4, i).alias("category"), stamp.alias("updated_at"))
    orders = ids.select(i.alias("id"), (_uniform(seed + 5, 1, total, i)).cast("bigint").alias("customer_id"),
                        stamp.alias("created_at"), stamp.alias("updated_at"))
    lines = (ids.select(i.alias("order_id"), F.explode(F.sequence(F.lit(1), _uniform(seed + 6, 1, 5, i))).alias("k")))
    o, k = F.col("order_id"), F.col("k")
    items = lines.select(
        (o * 8 + k).alias("id"), o.alias("order_id"),
        _uniform(seed + 7, 1, total, o, k).cast("bigint").alias("product_id"),
        _uniform(seed + 8, 1, 10, o, k).alias("quantity"),
        (_uniform(seed + 9, 1000, 50000, o, k) / F.lit(100)).cast("decimal(18,2)").alias("price"),
        stamp.alias("updated_at"))
    return {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}


def generate_chain(spark: SparkSession, a_count: int, children_per_parent: int, run_ts: str,
                   partitions: int | None = None) -> dict[str, DataFrame]:
    """``a_count`` roots, ``children_per_parent`` chain_b rows under each, and one
    chain_c, chain_d and chain_e row under each chain_b row. Labels are
    ``a_{i}``, ``b_{a_id}_{j}``, ``c_{b_id}``, ``d_{c_id}``, ``e_{d_id}``."""
    stamp = run_stamp_utc(run_ts)
    roots = spark.range(1, a_count + 1, numPartitions=partitions)
    a = roots.select("id", F.concat(F.lit("a_"), (F.col("id") - 1).cast("string")).alias("name"),
                     stamp.alias("updated_at"))
    b = (roots.select(F.col("id").alias("a_id"),
                      F.explode(F.sequence(F.lit(0), F.lit(children_per_parent - 1))).alias("j"))
         .select(((F.col("a_id") - 1) * children_per_parent + F.col("j") + 1).alias("id"), "a_id",
                 change_label(F.lit("b"), F.col("a_id"), F.col("j").cast("string")).alias("value_b"),
                 stamp.alias("updated_at")))

    def one_below(parent: DataFrame, key: str, label: str, value: str) -> DataFrame:
        return parent.select(F.col("id"), F.col("id").alias(key),
                             F.concat(F.lit(f"{label}_"), F.col("id").cast("string")).alias(value),
                             stamp.alias("updated_at"))

    c = one_below(b, "b_id", "c", "value_c")
    d = one_below(c, "c_id", "d", "value_d")
    e = one_below(d, "d_id", "e", "value_e")
    return {"chain_a": a, "chain_b": b, "chain_c": c, "chain_d": d, "chain_e": e}
