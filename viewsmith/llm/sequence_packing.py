"""Packing documents into token sequences of fixed length, as full as can be.

How many pieces there are of each length says all that the packing needs, however many
documents there are. Over that histogram a linear program asks how often to use each
configuration, a set of lengths that fit into one sequence, so that every piece has a
place and the sequences are few. It has far too many configurations to list, so it is
solved by multiplicative weights: each length has a price, which falls as its pieces find
places and rises while they wait, and a knapsack table over all fill levels gives the
configurations worth most at these prices. Each round uses them a whole number of times,
which rounds the solution as it grows. What is left then goes where it fits best.

The documents never meet: pieces of a length are numbered across all files, and the
number alone tells a piece its sequence and its place there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from viewsmith.llm.byte_tokens import encoder, read_vocabulary
from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table

SIZE = 2048
END = 0  # the id that closes a document
ROUNDS = 20
SHARE = 0.25  # of the waiting pieces of a length that a round may place
RATE = 0.2  # how strongly prices follow the pieces that wait
SLACK = 0.05  # how much less than the best a configuration may be worth
ROWS_AT_ONCE = 500

Configuration = tuple[tuple[int, int], ...]  # (length, how many), longest first


def best_fillings(price: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``size``: the highest total price of lengths that fit into it,
    and one length of such a choice (0: none). ``price`` is 0 where there is no piece."""
    lengths = np.flatnonzero(price)
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        if fitting:
            total = price[lengths[:fitting]] + best[room - lengths[:fitting]]
            at = fitting - 1 - int(total[::-1].argmax())  # of equals the longest
            best[room], choice[room] = total[at], lengths[at]
    return best, choice


def best_fit(counts: np.ndarray, size: int) -> Counter[Configuration]:
    """Pieces placed from the longest to the shortest, each where the least room remains.
    Sequences filled alike are handled together."""
    alike: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)  # by the room left
    open_ones = np.zeros(size + 1, np.int64)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(open_ones[length:])
            if len(fitting):
                room = length + int(fitting[0])
                filled, found = alike[room].pop()
                used = min(found, left)
                open_ones[room] -= used
                if found > used:
                    alike[room].append((filled, found - used))
            else:
                room, filled, used = size, (), max(1, left // (size // length))
            each = min(room // length, left // used)
            alike[room - each * length].append(((*filled, (length, each)), used))
            open_ones[room - each * length] += used
            left -= each * used
    found = Counter()
    for filled in alike.values():
        for configuration, used in filled:
            found[configuration] += used
    return found


def configurations(counts: np.ndarray, size: int = SIZE) -> Counter[Configuration]:
    """How often to use each configuration, so that all pieces have a place.
    ``counts[n]`` is the number of pieces of ``n`` tokens, for 0 < n <= size."""
    left, found = counts.copy(), Counter()
    for _ in range(ROUNDS):
        lengths = np.flatnonzero(left)
        if not len(lengths):
            break
        placed = 1 - left[lengths] / counts[lengths]
        price = np.zeros(size + 1)
        price[lengths] = lengths / size * np.exp(RATE * (placed.mean() - placed))
        best, choice = best_fillings(price, size)
        free = np.ceil(SHARE * left).astype(np.int64)
        for length in lengths[::-1].tolist():
            if price[length] + best[size - length] < (1 - SLACK) * best[size]:
                continue
            used, room = Counter({length: 1}), size - length
            while choice[room]:
                used[int(choice[room])] += 1
                room -= int(choice[room])
            times = min(int(free[part]) // many for part, many in used.items())
            if times:
                found[tuple(sorted(used.items(), reverse=True))] += times
                for part, many in used.items():
                    free[part] -= times * many
                    left[part] -= times * many
    return found + best_fit(left, size)


class Places:
    """Sequence and offset of the n-th piece of each length."""

    def __init__(self, plan: Counter[Configuration], size: int):
        slots, sequence, taken = [], 0, Counter()
        for configuration, times in plan.items():
            ends = accumulate(length * many for length, many in configuration)
            for (length, many), end in zip(configuration, ends):
                slots.append((length, taken[length], many, sequence, end - length * many))
                taken[length] += times * many
            sequence += times
        self.slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
        self.first = np.searchsorted(self.slots[:, 0], np.arange(size + 2))

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = self.first[length], self.first[length + 1]
        while (high - low > 1).any():  # the last slot that begins at the number or before
            middle = (low + high) // 2
            later = self.slots[np.minimum(middle, len(self.slots) - 1), 1] > number
            low, high = np.where(later | (high - low <= 1), low, middle), np.where(later, middle, high)
        _, begin, many, sequence, offset = self.slots[low].T
        return sequence + (number - begin) // many, offset + (number - begin) % many * length


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` tokens: one, or full ones after a first
    that may be shorter."""
    first = n % size or min(n, size)
    return [(0, first), *((start, size) for start in range(first, n, size))]


def token_pieces(docs: DataFrame, vocabulary: tuple[bytes, bytes], size: int) -> DataFrame:
    """The pieces of every row of ``docs``, each numbered among those of its length in
    its task (``part``). ``ids`` are unsigned 32-bit numbers, little end first."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part int, place bigint"
    fields = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def encode(batches):
        tokens, part = encoder(*vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(begin, ROWS_AT_ONCE)
                found = []
                for row, text in enumerate(rows["text"].to_pylist()):
                    ids = np.append(tokens.encode(text or "", special=True), END).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), size)):
                        found.append((row, piece, start, length, ids[start:start + length].tobytes(), part,
                                      int(seen[length])))
                        seen[length] += 1
                row, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)).cast(fields.field(0).type),
                     *(pa.array(x, fields.field(i + 1).type) for i, x in enumerate(columns))], schema=fields)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack(docs: DataFrame, vocabulary: tuple[bytes, bytes], size: int = SIZE) -> DataFrame:
    """Where each piece of each row of ``docs`` lies: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (BINARY, unsigned 32-bit numbers,
    little end first), ``sequence_id`` (from 0) and ``offset``. Sequences have no gaps before
    or between pieces.

    Documents end with id 0; only those longer than ``size`` are cut. Null and empty texts
    are that one id. Rows that are equal in doc_id are packed like any others, and other
    columns are ignored.
    """
    pieces = written(token_pieces(docs, vocabulary, size), "token-pieces")
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    places = Places(configurations(counts, size), size)

    def place(batches):
        for batch in batches:
            found = places.of(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in found)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(sizes, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("place")).alias("number"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, "
                                      "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 2,048 tokens, with a
    checksum of each piece's ids."""
    packed = pack(read_table(spark, folder, "documents"), read_vocabulary(), SIZE)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")
