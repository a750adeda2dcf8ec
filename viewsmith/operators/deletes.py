"""Finding keys that a target still holds but its sources no longer yield.

Both sides hash their keys into the same buckets and sum up each bucket's keys in one
number. Only where the numbers differ are keys compared one by one, so a target that has
kept up costs two counts and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 10_000
MOST_BUCKETS = 100_000  # each has one row in what all tasks are told


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), F.col("id")), F.lit(buckets)).alias("bucket")


def key_digests(keys: DataFrame, buckets: int) -> DataFrame:
    """``bucket``, ``n`` and ``digest`` of the BIGINT keys ``id``; equal for equal keys in any order."""
    return keys.groupBy(_bucket(buckets)).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("digest"))


def obsolete_keys(held: DataFrame, current: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rows of ``held`` whose ``id`` is not in ``current``. Both have each ``id`` once and are
    read twice, so they should be written tables."""
    if buckets is None:
        buckets = max(1, min(MOST_BUCKETS, held.count() // KEYS_PER_BUCKET))
    now = key_digests(current, buckets).select("bucket", F.struct("n", "digest").alias("_now"))
    differing = F.broadcast(key_digests(held, buckets).join(now, "bucket", "left").where(
        ~F.struct("n", "digest").eqNullSafe(F.col("_now"))).select("bucket"))
    suspect, other = (keys.withColumn("bucket", _bucket(buckets)).join(differing, "bucket", "left_semi").drop("bucket")
                      for keys in (held, current))
    return suspect.join(other.select("id"), "id", "left_anti")
