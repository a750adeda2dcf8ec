"""Ranked search: the documents that fit each query text best, by weighted terms.

The index is parted by term, and each part has one stage as its owner. Queries travel
in bundles: a bundle brings along the scores that documents have so far, the stage adds
what its own terms are worth, and the next stage goes on from there. Rare terms come
first, so few documents have a score while bundles travel; the terms that nearly every
document has belong to the last stage, which picks the best documents on the spot.

Documents are handled in blocks, so no task holds more than one bundle's scores of one
block. All scores are sums of whole numbers, which do not depend on their order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # letters, digits and all beyond ASCII, in UTF-8
LENGTH_SHARE = 90  # of 100: how far a document's length counts
QUERIES_AT_ONCE = 4096  # known to every task
BUNDLE = 256  # queries whose scores travel together
# Share of all additions that the stages up to each one make: little travels between them.
STAGE_SHARES = (1 / 64, 1 / 8, 1)
DOCUMENTS = -1  # stands for a term where a block lists its documents
NO_ID = np.iinfo(np.int64).min

POSTINGS = pa.schema([("block", pa.int64()), ("term", pa.int32()), ("docs", pa.list_(pa.int64())),
                      ("counts", pa.list_(pa.int32()))])
SCORES = pa.schema([("bundle", pa.int32()), ("block", pa.int64()), ("query", pa.int32()),
                    ("docs", pa.list_(pa.int32())), ("scores", pa.list_(pa.int64()))])
BEST = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def text_terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8, with repeats; A-Z in lower case."""
    return TERM.findall((text or "").encode("utf-8").lower())


def term_weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def gains(count: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What one unit of term weight adds to documents with ``length`` terms that have
    the term ``count`` times; ``documents`` and ``terms`` are the totals of all texts."""
    measure = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // terms
    return 1_000_000_000 * count // (1000 * count + 8 * measure)


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each block of ``docs`` and each term of ``vocabulary`` in it: the places of the
    documents that have the term, and how often. Under :data:`DOCUMENTS`, the doc_ids of
    the block's documents with any term at all, and how many terms they have."""
    def index(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, lengths, places, terms = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].fill_null(NO_ID).to_pylist(), batch["text"].to_pylist()):
                words = text_terms(text)
                if words:
                    known = [x for x in map(vocabulary.get, words) if x is not None]
                    terms += known
                    places += [len(ids)] * len(known)
                    ids.append(doc_id)
                    lengths.append(len(words))
            key, count = np.unique(np.array(terms, np.int64) << 32 | np.array(places, np.int64), return_counts=True)
            term, first = np.unique(key >> 32, return_index=True)
            starts = np.append(0, first + len(ids))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(starts), block), pa.int64()),
                pa.array(np.append(DOCUMENTS, term), pa.int32()),
                _lists(np.append(np.array(ids, np.int64), key & 0xFFFFFFFF), starts, pa.int64()),
                _lists(np.append(np.array(lengths, np.int64), count), starts, pa.int32())], schema=POSTINGS)
            block += 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, from_arrow_schema(POSTINGS))


def term_stages(additions: np.ndarray) -> np.ndarray:
    """The owner stage of each term, from how many scores the term adds to."""
    order = np.argsort(additions, kind="stable")
    reached = np.cumsum(additions[order]) / max(1, additions.sum())
    stage = np.empty(len(additions), np.int64)
    stage[order] = np.minimum(np.searchsorted(STAGE_SHARES, reached), len(STAGE_SHARES) - 1)
    return stage


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``doc_id`` and ``score`` of each query's ``k`` best in every block."""
    vocabulary: dict[bytes, int] = {}
    query_terms = [{vocabulary.setdefault(x, len(vocabulary)) for x in text_terms(text)} for text in texts]
    asking: list[list[int]] = [[] for _ in vocabulary]
    for query, terms in enumerate(query_terms):
        for term in terms:
            asking[term].append(query)

    found = written(postings(docs, vocabulary), "postings")
    sizes = found.groupBy("term").agg(F.sum(F.size("docs")).alias("n"), F.sum(
        F.when(F.col("term") == DOCUMENTS, F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x))
    ).alias("terms")).collect()  # one row for each term of the queries
    having = np.zeros(len(vocabulary), np.int64)
    documents = all_terms = 0
    for row in sizes:
        if row.term == DOCUMENTS:
            documents, all_terms = row.n, row.terms or 0
        else:
            having[row.term] = row.n
    weight = [term_weight(documents, n) for n in having.tolist()]
    stages = term_stages(having * [len(x) for x in asking])

    def stage(last: bool):
        def add(key: tuple[pa.Scalar, ...], scores: pa.Table, terms: pa.Table) -> pa.Table:
            bundle, block = (x.as_py() for x in key)
            first = bundle * BUNDLE
            listed = terms.filter(pa.compute.equal(terms["term"], DOCUMENTS))
            ids = listed["docs"].combine_chunks().flatten().to_numpy()
            length = listed["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            total = np.zeros((min(BUNDLE, len(texts) - first), len(ids)), np.int64)
            for query, at, score in zip(scores["query"].to_pylist(), scores["docs"], scores["scores"]):
                total[query - first, at.values.to_numpy()] = score.values.to_numpy()
            for term, at, count in zip(terms["term"].to_pylist(), terms["docs"], terms["counts"]):
                if term != DOCUMENTS:
                    at = at.values.to_numpy()
                    gain = weight[term] * gains(count.values.to_numpy().astype(np.int64), length[at], documents, all_terms)
                    for query in asking[term]:
                        if 0 <= query - first < len(total):
                            total[query - first, at] += gain
            if last:
                return _best(total, ids, first, k)
            query, at = np.nonzero(total)
            present, starts = np.unique(query, return_index=True)
            return pa.table([pa.array(np.full(len(present), bundle), pa.int32()),
                             pa.array(np.full(len(present), block), pa.int64()),
                             pa.array(present + first, pa.int32()), _lists(at, starts, pa.int32()),
                             _lists(total[query, at], starts, pa.int64())], schema=SCORES)

        return add

    spark = docs.sparkSession
    bundles = range(-(-len(texts) // BUNDLE))
    owners = [(term, int(stages[term]), bundle) for term, queries in enumerate(asking)
              for bundle in {query // BUNDLE for query in queries}]
    owners += [(DOCUMENTS, number, bundle) for number in range(len(STAGE_SHARES)) for bundle in bundles]
    owned = found.join(F.broadcast(spark.createDataFrame(owners, "term int, stage int, bundle int")), "term")
    scores = spark.createDataFrame([], from_arrow_schema(SCORES))
    for number in range(len(STAGE_SHARES)):
        last = number == len(STAGE_SHARES) - 1
        terms = owned.where(F.col("stage") == number).drop("stage")
        scores = scores.groupBy("bundle", "block").cogroup(terms.groupBy("bundle", "block")).applyInArrow(
            stage(last), from_arrow_schema(BEST if last else SCORES))
    return scores


def _best(total: np.ndarray, ids: np.ndarray, first: int, k: int) -> pa.Table:
    """The ``k`` highest scores above 0 of each row of ``total``, the smaller doc_id first among equals."""
    found = []
    for query, scores in enumerate(total):
        least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
        at = np.flatnonzero(scores >= least)
        at = at[np.lexsort((ids[at], -scores[at]))[:k]]
        found.append((np.full(len(at), query + first), ids[at], scores[at]))
    query, doc_id, score = (np.concatenate(x) for x in zip(*found))
    return pa.table([pa.array(query, pa.int32()), pa.array(doc_id, pa.int64(), mask=doc_id == NO_ID),
                     pa.array(score, pa.int64())], schema=BEST)


def _portions(queries: DataFrame) -> Iterator[list]:
    rows = queries.toLocalIterator()
    while portion := list(islice(rows, QUERIES_AT_ONCE)):
        yield portion


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` rows of ``docs``
    with the highest scores above 0 for each row of ``queries (item_id, text)``.

    A query's terms count once each. Equal scores are ranked by doc_id, a null one first.
    Texts that are null or have no terms find nothing and are not found. Rows that are
    equal in doc_id are ranked each for itself. Queries go :data:`QUERIES_AT_ONCE` at a
    time to all tasks, against all documents. Other columns are ignored.
    """
    parts = []
    for portion in _portions(queries.select("item_id", "text")):
        names = docs.sparkSession.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(portion)],
            f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (_search(docs, [row.text for row in portion], k)
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        parts.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                              F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best ``documents`` for every item of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
