"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint summarises a text's word shingles in 64 bits, so that similar texts
get fingerprints that differ in few of them. Equal fingerprints are collapsed
first; only distinct ones are compared.

To find close fingerprints without comparing all of them, the 64 bits are cut into
blocks. Two fingerprints that differ in at most ``distance`` bits agree in at
least two of ``distance + 2`` blocks, so each fingerprint is sent once for every
pair of blocks, to the bucket of its bits there. In a bucket, a hierarchical index
in Gray order finds the close ones: sorted by Gray rank, neighbours share many
bits; groups of neighbours keep the bits that all of them share in a node above
them, and a whole group is left out as soon as a fingerprint differs from those
shared bits in too many places. A bucket returns the links of a spanning forest,
never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.llm.components import connected_components, smallest_reachable
from viewsmith.llm.tables import grouped, whole_groups, written
from viewsmith.sources.tables import read_table

BITS = 64
SEED = 42
FAN_OUT = 16  # fingerprints or nodes below a node of the index
PAIRS_AT_ONCE = 1 << 21  # comparisons held in memory together


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case. A text shorter than
    a shingle counts as one shingle, and one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        shifted = [words[start + i: start + i + (1 << 16)] for i in range(shingle)]
        joined = map(b" ".join, zip(*shifted)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`text_fingerprint` of a column of texts, in Arrow batches."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over the codes of many buckets, each with a tree of its own.

    ``bucket`` numbers the bucket of each code in ascending order. A level of the
    tree has the first leaf of each node (``starts``) and the bits in which all
    leaves below it agree (``shared``).
    """

    def __init__(self, bucket: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), bucket))
        self.codes = codes[self.order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        self.size = np.diff(np.append(first, len(codes)))
        self.place = np.arange(len(codes)) - np.repeat(first, self.size)
        self.levels = []
        width = 1
        while width < self.size.max(initial=1):
            width *= FAN_OUT
            starts = np.flatnonzero(self.place % width == 0)
            length = np.diff(np.append(starts, len(codes)))
            differ = np.bitwise_or.reduceat(self.codes ^ np.repeat(self.codes[starts], length), starts)
            self.levels.append((starts, ~differ))

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places ``(i, j)``, i < j in Gray order, of codes of one bucket that differ in
        at most ``distance`` bits, in blocks of bounded size."""
        if not self.levels:
            return
        work = np.cumsum(np.repeat(self.size, self.size))
        cuts = np.searchsorted(work, np.arange(PAIRS_AT_ONCE, work[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
        begin = 0
        for end in np.unique(np.append(cuts, len(self.codes))):
            query = np.arange(begin, end)
            begin = end
            top = self.levels[-1][0]
            node = np.searchsorted(top, query, side="right") - 1
            for depth in range(len(self.levels) - 1, -1, -1):
                starts, shared = self.levels[depth]
                ends = np.append(starts[1:], len(self.codes))[node]
                apart = np.bitwise_count((self.codes[query] ^ self.codes[starts[node]]) & shared[node])
                keep = (apart <= distance) & (ends > query + 1)
                query, node, ends = query[keep], node[keep], ends[keep]
                below = self.levels[depth - 1][0] if depth else np.arange(len(self.codes))
                low, high = np.searchsorted(below, starts[node]), np.searchsorted(below, ends)
                count = high - low
                query = np.repeat(query, count)
                node = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            close = (node > query) & (np.bitwise_count(self.codes[query] ^ self.codes[node]) <= distance)
            yield query[close], node[close]


def bucket_links(bucket: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest over the close codes of each bucket."""
    _, number, size = np.unique(bucket, return_inverse=True, return_counts=True)
    shared = size[number] > 1
    number, codes = number[shared], codes[shared]
    by_bucket = np.argsort(number, kind="stable")
    index = GrayIndex(number[by_bucket], codes[by_bucket])
    label = np.arange(len(codes))
    for left, right in index.close_pairs(distance):
        moved = np.flatnonzero(label != np.arange(len(codes)))
        label = smallest_reachable(len(codes), np.append(left, moved), np.append(right, label[moved]))
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return index.codes[moved], index.codes[label[moved]]


def block_masks(distance: int) -> list[int]:
    """Bits of every pair of ``distance + 2`` blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, BITS, distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``distance``
    bits, directly or over other links; at most one per value and pair of blocks."""
    def search(batches):
        for table in whole_groups(batches, "bucket"):
            a, b = bucket_links(table["bucket"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(block_masks(distance))])
    buckets = (prints.select("fingerprint", F.explode(keys).alias("key"))
               .select("fingerprint", F.xxhash64("key.pair", "key.bits").alias("bucket")))
    return grouped(buckets, "bucket").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the
    smallest doc_id among the documents reachable over fingerprints that differ in
    at most ``distance`` bits.

    Texts without words (null, empty) have fingerprint 0 and are linked like any
    other. Rows with a null doc_id get the component of their group, which is null
    only if no row of it has a doc_id. Other columns of ``docs`` are ignored.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(first.select("fingerprint"), distance))
    owner = F.coalesce("component", "fingerprint")
    rooted = (first.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", owner.alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, all columns unchanged: the one with the
    smallest doc_id, a null one before all others.

    Texts that share a doc_id are documents of their own. Of rows that are equal in
    doc_id and text one stays.
    """
    def named(doc_id: str, text_hash: str) -> list[Column]:
        """Two plain columns without nulls, so that the join and what follows share one shuffle."""
        return [F.coalesce(doc_id, text_hash).alias("id"), F.xxhash64(text_hash, F.isnull(doc_id)).alias("hash")]

    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(rows.select(F.struct("doc_id", "text_hash").alias("doc_id"), "text"), shingle, distance)
    first = written(groups.where("doc_id = component_id").select(*named("doc_id.doc_id", "doc_id.text_hash")).distinct(),
                    "first-documents")
    return (rows.select("row", *named("doc_id", "text_hash")).join(first, ["id", "hash"], "left_semi")
            .dropDuplicates(["id", "hash"]).select("row.*"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of ``documents``: three-word shingles,
    up to three differing bits, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
