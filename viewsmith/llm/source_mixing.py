"""Mixing sources to target weights by repeating documents.

Each source has a target share of the mixed text. Its repetition rate is that share
over the share it has now, and every document is repeated a Poisson number of times
with this rate as mean: the total comes out right without counting documents one
by one, and every document decides for itself. The number is found by inverting the
Poisson distribution at a point that a seeded hash of the document picks, so a
rerun, or a task that is tried again, repeats the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table

SEED = 20_240_304
TEMPER = 0.5  # exponent that lifts small sources: 1 keeps their shares, 0 makes all equal
LARGEST_MEAN = 256.0  # a larger mean is drawn as a sum of equal parts


def tempered_weights(docs: DataFrame, exponent: float = TEMPER) -> DataFrame:
    """``(source, chars, weight)`` with weight = chars to the power ``exponent``."""
    return (docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars"))
            .select("source", "chars", F.pow("chars", F.lit(exponent)).alias("weight")))


def repetition_rates(weights: DataFrame, size: float = 1.0) -> DataFrame:
    """``(source, draws, steps)``: how often to draw for a document of each source, and
    the cumulative Poisson probabilities of a draw.

    ``size`` is the mixed text's expected length over the input's. Sources without
    text, or without a positive weight, are left out.
    """
    usable = weights.where("chars > 0 and weight > 0")
    total = usable.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = size * (total.chars or 0) / (total.weight or 1)
    parts = usable.select("source", (F.col("weight") * scale / F.col("chars")).alias("rate"))
    parts = parts.withColumn("draws", F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
    return parts.withColumn("mean", F.col("rate") / F.col("draws")).select("source", "rate", "draws", F.expr("""
        aggregate(sequence(1, int(mean + 12 * sqrt(mean) + 20)),
                  named_struct('p', exp(-mean), 'steps', array(exp(-mean))),
                  (so_far, k) -> named_struct(
                      'p', so_far.p * mean / k,
                      'steps', array_append(so_far.steps, element_at(so_far.steps, -1) + so_far.p * mean / k)),
                  so_far -> so_far.steps)""").alias("steps"))


def repetitions(identity: Column, draws: Column, steps: Column, seed: int) -> Column:
    """A Poisson number picked by the hash of ``identity`` and ``seed``."""
    def draw(k: Column) -> Column:
        point = (F.xxhash64(F.lit(seed), k, identity).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
        return F.size(F.filter(steps, lambda step: step < point))

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), draw), F.lit(0), lambda a, b: a + b)


def mix(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """``docs`` repeated so that each source reaches its share of ``weights (source,
    chars, weight)``, in random order over all partitions.

    Null is a source like any other. A source that ``weights`` lacks, or gives no
    positive weight, contributes nothing, and neither does a source without text.
    Rows that are equal in doc_id and text are repeated equally often. All columns of
    ``docs`` are returned unchanged.
    """
    rates = written(repetition_rates(weights, size), "mixing-rates").withColumnRenamed("source", "rated_source")
    packed = docs.select(F.struct(*docs.columns).alias("row"), "source",
                         F.xxhash64("doc_id", "text").alias("identity"))
    repeated = (packed.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))
                .withColumn("times", repetitions(F.col("identity"), F.col("draws"), F.col("steps"), seed))
                .where("times > 0")
                .select("row", "identity", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "copy", "identity")
    return repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")


def mix_tempered(docs: DataFrame) -> DataFrame:
    """:func:`mix` to :func:`tempered_weights`."""
    return mix(docs, written(tempered_weights(docs), "source-weights"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` mixed to tempered source weights, about as long as before."""
    return mix_tempered(read_table(spark, folder, "documents"))
