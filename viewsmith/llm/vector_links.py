"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and catches the vectors inside a cap around it. Close vectors
lie in common caps, so only those caught together are compared. The directions form
a product code: the space is turned at random and cut into two halves, and each
direction is put together from one codeword per half. So a vector's filters are found
from its products with the few codewords, by listing the combinations whose sum is
large enough, and not by trying all directions. The turn spreads the length of
vectors evenly that have most of it in a few dimensions, and a vector that few caps
reach gets the ones nearest to it. Vectors of few dimensions have the cells of a grid
as filters instead, which miss no pair.

Vectors caught by the same filter meet in one task, which verifies them by their
cosine. A pair that shares several filters counts at the first of them only. Equal
vectors are collapsed before, and a filter that catches very many is split into
blocks that are compared pairwise. What leaves a task is a count and a link per
vector, never the pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.llm.components import connected_components, smallest_reachable
from viewsmith.llm.tables import grouped, whole_groups, written
from viewsmith.sources.tables import read_table

COSINE = 0.93
CODEWORDS = 256  # per half of the dimensions; their combinations are the filters
FILTERS = 48  # that catch a vector, on average
LEAST_FILTERS = 32  # that every vector gets
GRID_SIZE = 10  # dimensions up to which the cells of a grid are the filters
BLOCK = 1024  # vectors of a filter compared in one go
ROWS_AT_ONCE = 256


@lru_cache(maxsize=8)
def codewords(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, as columns, in either half of a randomly turned space of
    ``size`` dimensions; the same in every task."""
    draw = np.random.default_rng(size)
    turned, scale = np.linalg.qr(draw.standard_normal((size, size)))
    turned *= np.sign(np.diag(scale))
    halves = []
    for axes in np.split(turned, [size // 2], axis=1):
        words = draw.standard_normal((axes.shape[1], CODEWORDS))
        halves.append(axes @ (words / np.linalg.norm(words, axis=0)))
    return halves[0], halves[1]


@lru_cache(maxsize=8)
def cap_height(size: int) -> float:
    """The sum of products from which a filter catches a vector of ``size`` dimensions, so
    that random vectors are caught :data:`FILTERS` times."""
    random = np.random.default_rng(0).standard_normal((128, size))
    random /= np.linalg.norm(random, axis=1, keepdims=True)
    first, second = [random @ words for words in codewords(size)]
    sums = (first[:, :, None] + second[:, None, :]).ravel()
    place = len(sums) - FILTERS * len(random)
    return float(np.partition(sums, place)[place])


def grid_cells(vectors: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For unit vectors, the ascending numbers of all grid cells within half the distance
    that ``cosine`` allows. The middle between two close vectors lies in a cell of both."""
    size = vectors.shape[1]
    width = 2 * (np.sqrt(max(2 - 2 * cosine, 0)) + 0.001)  # a little more, for rounding
    home, place = np.divmod(vectors / width, 1)
    step = np.where(place < 0.5, -1, 1)  # to the only neighbour near enough in a dimension
    moves = np.arange(2 ** size)[:, None] >> np.arange(size) & 1
    row, move = np.nonzero(np.minimum(place, 1 - place) ** 2 @ moves.T <= 1 / 16)
    weights = np.array([pow(int(2 / width) + 4, i, 2 ** 31) for i in range(size)])
    number = ((home.astype(np.int64) @ weights)[row] + ((step * weights) @ moves.T)[row, move]) % 2 ** 31
    return [np.unique(x).astype(np.int32) for x in np.split(number, np.searchsorted(row, np.arange(1, len(vectors))))]


def filters(vectors: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For unit vectors, the ascending numbers of all filters that catch each one."""
    size = vectors.shape[1]
    if size <= GRID_SIZE:
        return grid_cells(vectors, cosine)
    first, second = [vectors @ words for words in codewords(size)]
    best = [np.partition(x, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS:] for x in (first, second)]
    sums = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(vectors), -1)
    least = np.minimum(cap_height(size), np.partition(sums, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS])[:, None]
    row, a = np.nonzero(first + second.max(axis=1, keepdims=True) >= least)
    pair, b = np.nonzero(first[row, a][:, None] + second[row] >= least[row])
    number = (a[pair] * CODEWORDS + b).astype(np.int32)
    return np.split(number, np.searchsorted(row[pair], np.arange(1, len(vectors))))


def caught(embedding: Column, cosine: float) -> Column:
    """:func:`filters` of a column of vectors of any lengths."""
    @F.pandas_udf("array<int>")
    def of(column: pd.Series) -> pd.Series:
        found: list = [None] * len(column)
        sizes = column.map(len).to_numpy()
        for size in np.unique(sizes):
            places = np.flatnonzero(sizes == size)
            for start in range(0, len(places), ROWS_AT_ONCE):
                block = places[start:start + ROWS_AT_ONCE]
                vectors = np.stack(column.iloc[block].to_list()).astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                for place, numbers in zip(block, filters(vectors, cosine)):
                    found[place] = numbers
        return pd.Series(found)

    return of.asNondeterministic()(embedding)


def count_links(vectors: np.ndarray, known: list[np.ndarray], number: int, side: np.ndarray, copies: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links found at filter ``number`` among vectors of unit length: for each vector how
    many others it is linked to here first, and the smallest one it reaches.

    ``known`` has each vector's filters; ``side`` tells two blocks of a split filter
    apart, which are compared only with each other, and is 0 throughout otherwise.
    """
    count = len(vectors)
    earlier = np.concatenate([x[x < number] for x in known])
    owner = np.repeat(np.arange(count), [np.count_nonzero(x < number) for x in known])
    _, column, uses = np.unique(earlier, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    met = np.zeros((count, column.max(initial=-1) + 1), np.float32)
    met[owner[shared], column] = 1
    links, label = np.zeros(count, np.int64), np.arange(count)
    split = side.any() and not side.all()
    for start in range(0, count, ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        close = vectors[rows] @ vectors.T >= cosine
        close[np.arange(close.shape[0]), np.arange(start, start + close.shape[0])] = False
        if split:
            close &= side[rows, None] != side[None, :]
        a, b = np.nonzero(close)
        label = smallest_reachable(count, np.concatenate([a + start, np.arange(count)]), np.concatenate([b, label]))
        links[rows] = (close & (met[rows] @ met.T == 0)) @ copies
    return links, label


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``embeddings (vec_id,
    embedding, label)``: how many other vectors of the same label have at least this
    cosine, and the smallest vec_id reachable over such links.

    Null labels, and vectors that are null, empty, zero or hold null or non-finite
    numbers, link with nothing. Vectors of different lengths are not compared.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists(numbers, lambda x: x != 0))
    content = [F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(F.lit(i), "label", "embedding")) for i in (0, 1)]
    rows = embeddings.select("vec_id", "label", "embedding", content[0].alias("content"), content[1].alias("check"))
    distinct = written(rows.where("content is not null").groupBy("content", "check").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("filters", caught(F.col("embedding"), cosine)), "vectors")

    caps = distinct.select("*", F.explode("filters").alias("filter"), F.size("embedding").alias("size"))
    crowded = written(caps.groupBy("label", "size", "filter").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                      .where("blocks > 1"), "crowded-filters")
    caps = (caps.join(crowded, ["label", "size", "filter"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("content"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("meeting", F.xxhash64("label", "size", "filter", F.least("own", "other"), F.greatest("own", "other")))
            .select("meeting", "content", "copies", "embedding", "filters", "filter",
                    (F.col("own") > F.col("other")).cast("int").alias("side")))

    def compare(batches):
        for table in whole_groups(batches, "meeting"):
            keys = table["meeting"].to_numpy()
            edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            for begin, end in zip(edges[:-1], edges[1:]):
                if end - begin > 1:
                    group = table.slice(begin, end - begin)
                    vectors = np.stack(group["embedding"].to_pandas().to_list()).astype(np.float64)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    links, label = count_links(vectors, group["filters"].to_pandas().to_list(), group["filter"][0].as_py(),
                                               group["side"].to_numpy(), group["copies"].to_numpy(), cosine)
                    name = group["content"].to_numpy()
                    linked = label != np.arange(len(label))
                    linked |= links > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name[linked]), pa.array(name[label[linked]]), pa.array(links[linked])], ["a", "b", "links"])

    found = written(grouped(caps, "meeting").mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "content")
    counts = found.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links"))
    named = (distinct.select("content", "first_id", "copies").join(groups, "content", "left").join(counts, "content", "left")
             .select("content", "first_id", F.coalesce("component", "content").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select("content", "n_links", "component_id")
    return (rows.select("vec_id", "content").join(named, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of ``embeddings``; the first of a group is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"), COSINE)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
