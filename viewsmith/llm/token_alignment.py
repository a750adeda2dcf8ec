"""Aligning two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both cut a text into tokens, so both give a rising list of byte offsets where tokens end.
Merging the two lists meets every overlap of an A token with a B token once. The merge is
parted beforehand: along a diagonal of the merge matrix, a binary search finds how far
both lists are after a given number of steps. The parts are equal work, however long or
short the texts are, and none needs another one's result; only groups of tokens that go
on beyond the end of a part are stitched together afterwards.

How often an A token meets a B token is counted over all documents, each document once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from viewsmith.llm.byte_tokens import encoder, read_vocabulary
from viewsmith.llm.piece_tokens import read_model
from viewsmith.llm.tables import spread_join, written
from viewsmith.sources.tables import read_table

STEPS = 1 << 16  # of the merge in one part
ROWS_AT_ONCE = 200
SPACE = "▁"  # stands for a space in pieces


def merge_parts(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> list[tuple[int, int]]:
    """How many ends of ``a`` and of ``b`` (both rising) lie before every ``steps``-th step
    of their merge, in which an end of ``a`` comes before an equal one of ``b``."""
    total = len(a) + len(b)
    step = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(0, step - len(b)), np.minimum(step, len(a))
    while (open_ones := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(step), bool)
        taken[open_ones] = a[middle[open_ones]] <= b[(step - middle - 1)[open_ones]]
        low, high = np.where(open_ones & taken, middle + 1, low), np.where(open_ones & ~taken, middle, high)
    return list(zip(low.tolist(), (step - low).tolist()))


def align(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, ...]:
    """For tokens that end at ``a`` and ``b``, where the last ends are equal: the links, as
    places in ``a`` and in ``b``, and the group of every token of ``a`` and of ``b``."""
    parts = merge_parts(a, b, steps)
    left, right = [], []
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)  # tokens that end with one of the other side
    for (a0, b0), (a1, b1) in zip(parts, parts[1:]):
        of_a = b0 + np.searchsorted(b[b0:b1], a[a0:a1])
        of_b = a0 + np.searchsorted(a[a0:a1], b[b0:b1])
        both = np.isin(b[b0:b1], a[max(0, a0 - 1):a1], assume_unique=True)
        cut_b[b0:b1] = both
        left += [np.arange(a0, a1), of_b[~both]]
        right += [of_a, np.arange(b0, b1)[~both]]
    cut_a[np.searchsorted(a, b[cut_b])] = True
    return (*(np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right)),
            *(np.cumsum(x) - x for x in (cut_a, cut_b)))


class Pair:
    """Two tokenizers, the bytes of their tokens, and how ids are written down."""

    def __init__(self, vocabulary: tuple[bytes, bytes], model: bytes):
        self.a = encoder(*vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = self.a.tokens
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode("utf-8")
                        for i, piece in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        self.names = np.array([f"{i}{mark}" for ids, marks in ((len(self.bytes_a), ",|"), (len(pieces), ",;"))
                               for mark in marks for i in range(ids)], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the text is empty or either side changes it."""
        whole = f" {text}"
        data = whole.encode("utf-8")
        if text:
            a, b = self.a.encode(whole).astype(np.int64), np.array(self.b.encode(text), np.int64)
            if (b"".join(map(self.bytes_a.__getitem__, a.tolist())) == data
                    == b"".join(map(self.bytes_b.__getitem__, b.tolist()))):
                return a, b
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def spelled(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
        """All tokens group by group, A before B, each written down with the mark that follows it."""
        groups = np.arange(1 + (int(group_a[-1]) + 1 if len(group_a) else 0))
        first_a, first_b = np.searchsorted(group_a, groups), np.searchsorted(group_b, groups)
        names = np.empty(len(a) + len(b), np.int64)
        ending = np.zeros(len(a), np.int64)
        ending[first_a[1:] - 1] = 1
        names[np.arange(len(a)) + first_b[group_a]] = a + len(self.bytes_a) * ending
        ending = np.zeros(len(b), np.int64)
        ending[first_b[1:] - 1] = 1
        names[np.arange(len(b)) + first_a[group_b + 1]] = b + 2 * len(self.bytes_a) + len(self.bytes_b) * ending
        return self.names[names]


@lru_cache(maxsize=1)
def pair(vocabulary: tuple[bytes, bytes], model: bytes) -> Pair:
    """One pair of tokenizers per Python worker."""
    return Pair(vocabulary, model)


def _per_document(values: np.ndarray, documents: int) -> np.ndarray:
    return np.bincount(values, minlength=documents)


def aligned_tokens(docs: DataFrame, vocabulary: tuple[bytes, bytes], model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links, ``groups`` (STRING, like ``a1,a2|b1;a3|b2,b3``) and ``links``, an array of each
    linked ``(a, b)`` pair of ids and how many ``times`` it is linked.

    A is the byte vocabulary over a space and the text, B the piece model over the text.
    Texts that are null, empty, or changed by a tokenizer have no tokens. Other columns
    are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
              "links array<struct<a:int,b:int,times:int>>")
    fields = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        both = pair(vocabulary, model)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(begin, ROWS_AT_ONCE)
                n = rows.num_rows
                ids = [both.encode(text or "") for text in rows["text"].to_pylist()]
                a, b = (np.concatenate(side) for side in zip(*ids))
                n_a, n_b = (np.array([len(x) for x in side]) for side in zip(*ids))
                # Texts lie one after the other, and each ends for both sides at once.
                left, right, group_a, group_b = align(np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b]))
                doc_a = np.repeat(np.arange(n), n_a)
                n_groups = _per_document(doc_a[np.diff(group_a, prepend=-1) > 0], n)
                names = both.spelled(a, b, group_a, group_b)
                ends = np.cumsum(n_a + n_b)
                groups = ["".join(names[end - size:end])[:-1] for end, size in zip(ends.tolist(), (n_a + n_b).tolist())]
                width = len(both.bytes_b)
                code, times = np.unique((doc_a[left] * len(both.bytes_a) + a[left]) * width + b[right],
                                        return_counts=True)
                of_doc = code // (width * len(both.bytes_a))
                links = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int32()) for x in (code // width % len(both.bytes_a), code % width, times)],
                    fields=list(fields.field("links").type.value_type))
                starts = pa.array(np.append(0, np.cumsum(_per_document(of_doc, n))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(fields.field(0).type),
                     *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, _per_document(doc_a[left], n))),
                     pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(starts, links, type=fields.field("links").type)], schema=fields)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` (rows of :func:`aligned_tokens` that hold the pair linked) and
    ``best`` (whether no other pair of that ``a`` has a higher ``n``)."""
    counts = aligned.select(F.explode("links").alias("x")).groupBy("x.a", "x.b").agg(F.count("*").alias("n"))
    counts = written(counts, "link-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut every text of ``documents``: tokens, groups that both
    end at once, links, and how common those links are in all documents. ``n_best`` counts
    the links to the partner that their A id meets in most documents."""
    aligned = aligned_tokens(read_table(spark, folder, "documents"), read_vocabulary(), read_model())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256"))
                      .drop("groups"), "aligned-tokens")
    counts = written(link_counts(aligned), "links")
    links = aligned.select("row", F.explode("links").alias("x")).select("row", "x.*")
    common = spread_join(links, counts, ["a", "b"], "n").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(common, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"), "groups_sha256")
