"""Removing passages that occur more than once in a corpus, byte by byte.

A passage counts as repeated if its ``length`` bytes also start anywhere else. One
suffix array over a corpus would not fit any machine, so suffixes are sampled: in
every stretch of ``length`` bytes, the half-length string with the smallest hash is
the anchor, and equal stretches have equal anchors at equal places. Only anchors
that occur again need a closer look, and of equal surroundings only one copy does.

For those, the suffixes that begin at the anchors are sorted, and the interval of
each anchor is expanded breadth first as on a Burrows-Wheeler transform: each step
sorts the suffixes of an interval by the byte before them, which makes the suffixes
one byte longer and gives their common prefixes by increasing length. Neighbours
that cannot reach ``length`` any more are parted, and lone suffixes are left out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewsmith.llm.tables import grouped, spread_join, whole_groups, written
from viewsmith.sources.tables import read_table

LENGTH = 400
PLACE_BITS = 31  # of a hash give way to the place, so that the smallest value tells where it is
CONTEXTS_AT_ONCE = 20_000
ROWS_AT_ONCE = 500
FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2 to the 64


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of :data:`FACTOR` and their inverses, modulo 2 to the 64."""
    def up_to(base: int) -> np.ndarray:
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return up_to(FACTOR), up_to(pow(FACTOR, -1, 1 << 64))


BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, first, last)`` of each anchor in a text: where it is, and the first and
    last of the stretches of ``length`` bytes that have it as theirs."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    gram = length // 2
    power, inverse = _powers(1 << max(17, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[:len(data)], dtype=np.uint64)])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[:len(sums) - gram]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(FACTOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = 1, length - gram + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    place = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], first, np.append(first[1:], len(place)) - 1


def repeated_stretches(left: list[bytes], right: list[bytes], length: int) -> np.ndarray:
    """For suffixes ``right`` and the bytes ``left`` before them: whether the stretch of
    ``length`` bytes that begins ``t`` bytes before suffix ``i`` occurs at another suffix
    too, as ``result[i, t]``."""
    count, steps = len(right), max(map(len, left), default=0)
    room = np.array([len(x) for x in left])
    before = np.frombuffer(b"".join(x[::-1].ljust(steps + 1, b"\0") for x in left), np.uint8).reshape(count, -1)
    after = np.frombuffer(b"".join(x[:length].ljust(length, b"\0") for x in right), np.uint8).reshape(count, -1)
    order = np.argsort(after.view(f"S{length}").ravel(), kind="stable")
    apart = after[order[1:]] != after[order[:-1]]
    common = np.where(apart.any(axis=1), apart.argmax(axis=1), length)
    sizes = np.minimum([len(x) for x in right], length)
    common = np.append(0, np.minimum(common, np.minimum(sizes[order[1:]], sizes[order[:-1]])))
    repeated = np.zeros((count, steps + 1), bool)
    for step in range(steps + 1):
        same = np.flatnonzero(common >= length)
        repeated[order[same], step] = True
        repeated[order[same - 1], step] = True
        # An interval ends where the common prefix is too short to reach the length in the steps left.
        interval = np.cumsum(common < length - (steps - step))
        going_on = (np.bincount(interval)[interval] > 1) & (room[order] > step)
        kept = np.flatnonzero(going_on)
        if len(kept) < 2:
            break
        key = interval[kept] * 256 + before[order[kept], step]
        moved = np.argsort(key, kind="stable")
        key, kept = key[moved], kept[moved]
        together = np.flatnonzero(key[1:] == key[:-1])
        between = np.stack([kept[together] + 1, kept[together + 1] + 1], axis=1).ravel()
        order = order[kept]
        longer = np.zeros(len(kept), np.int64)
        if len(together):
            longer[together + 1] = 1 + np.minimum.reduceat(np.append(common, 0), between)[::2]
        common = longer
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"low": int(a), "high": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


ANCHORS = pa.schema([("doc", pa.int64()), ("place", pa.int32()), ("nearest", pa.int32()), ("farthest", pa.int32()),
                     ("anchor", pa.int64()), ("surroundings", pa.int64())])
CONTEXTS = pa.schema([("anchor", pa.int64()), ("surroundings", pa.int64()), ("copies", pa.int64()),
                      ("left", pa.binary()), ("right", pa.binary())])
RUNS = pa.schema([("anchor", pa.int64()), ("surroundings", pa.int64()), ("copies", pa.int64()),
                  ("runs", pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))])
STRETCHES = RUNS.append(pa.field("stretch", pa.binary()))


def _signed_hash(data, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(data, seed) - (1 << 63)


def text_anchors(text: bytes, length: int) -> list[tuple[int, ...]]:
    """Place of each anchor, how far before it its stretches begin at least and at most,
    and hashes of the anchor and of all bytes that its stretches cover."""
    view, gram = memoryview(text), length // 2
    return [(p, p - b, p - a, _signed_hash(view[p:p + gram]), _signed_hash(view[a:b + length], p - a))
            for p, a, b in zip(*(x.tolist() for x in anchors(np.frombuffer(text, np.uint8), length)))]


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowd: int = CONTEXTS_AT_ONCE) -> DataFrame:
    """``doc`` and ``spans`` (start, end in bytes; they may overlap) for the rows of
    ``texts (doc BIGINT, text BINARY)`` that hold repeated passages.

    An anchor with more than ``crowd`` different surroundings is too much for one task.
    Its surroundings stay where they are, and only their stretches are compared.
    """
    def find(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = [(doc, *x) for doc, text in zip(rows["doc"].to_pylist(), rows["text"].to_pylist())
                         for x in text_anchors(text, length)]
                yield _record_batch(found, ANCHORS)

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE).to_pylist()
                yield _record_batch([
                    (x["anchor"], x["surroundings"], x["copies"], row["text"][x["place"] - x["farthest"]:x["place"]],
                     row["text"][x["place"]:x["place"] - x["nearest"] + length])
                    for row in rows for x in row["wanted"]], CONTEXTS)

    def expand(batches):
        for table in whole_groups(batches, "anchor"):
            for part in _parts(table):
                yield _record_batch(expanded(part.to_pylist(), length), RUNS)

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CONTEXTS_AT_ONCE):
                yield _record_batch(compared(batch.slice(start, CONTEXTS_AT_ONCE).to_pylist(), length), STRETCHES)

    found = written(texts.mapInArrow(find, from_arrow_schema(ANCHORS)), "anchors")
    again = written(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    found = written(spread_join(found, again, ["anchor"], "n", "left_semi"), "repeated-anchors")
    # Where surroundings are equal, one copy of them stands for all.
    one = written(found.groupBy("anchor", "surroundings").agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"),
        F.min("nearest").alias("nearest"), F.min("farthest").alias("farthest")), "surroundings")
    # At most a millionth of all rows each, so at most a million anchors are told to all tasks.
    crowd = max(crowd, one.count() // 1_000_000)
    crowded = written(one.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor"),
                      "crowded-anchors")

    def contexts(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("doc").agg(F.collect_list(F.struct(
            "anchor", "surroundings", "copies", "place", "nearest", "farthest")).alias("wanted"))
        return texts.join(wanted, "doc").select("text", "wanted").mapInArrow(cut, from_arrow_schema(CONTEXTS))

    few = one.join(F.broadcast(crowded), "anchor", "left_anti")
    runs = written(grouped(contexts(few), "anchor").mapInArrow(expand, from_arrow_schema(RUNS)), "repeated-stretches")
    if not crowded.isEmpty():
        many = contexts(one.join(F.broadcast(crowded), "anchor", "left_semi"))
        stretches = written(many.mapInArrow(compare, from_arrow_schema(STRETCHES)), "stretches")
        elsewhere = F.count("*").over(Window.partitionBy("stretch")) > 1
        repeated = (stretches.where("stretch IS NOT NULL").withColumn("again", elsewhere).where("again")
                    .drop("again").unionByName(stretches.where("stretch IS NULL")).where("anchor IS NOT NULL"))
        runs = runs.unionByName(written(repeated.groupBy("anchor", "surroundings").agg(
            F.first("copies").alias("copies"), F.flatten(F.collect_list("runs")).alias("runs")), "crowded-stretches"))
    return (spread_join(found, runs, ["anchor", "surroundings"], "copies")
            .select("doc", "place", F.explode("runs").alias("run"))
            .groupBy("doc").agg(F.collect_list(F.struct(
                (F.col("place") - F.col("run.high")).alias("start"),
                (F.col("place") - F.col("run.low") + length).alias("end"))).alias("spans")))


def compared(contexts: list[dict], length: int) -> list[tuple]:
    """Repeated stretches among some contexts of crowded anchors, as runs, and the stretches
    that other tasks must know of: those found once, and without an anchor one of each
    that was found again. So no stretch comes from a task more than once."""
    first: dict[bytes, tuple[int, int]] = {}
    flags = [np.zeros(len(x["left"]) + 1, bool) for x in contexts]
    again = set()
    for number, x in enumerate(contexts):
        text = x["left"] + x["right"]
        for start in range(len(text) - length + 1):
            stretch, before = xxhash.xxh3_128_digest(text[start:start + length]), len(x["left"]) - start
            seen = first.setdefault(stretch, (number, before))
            if seen != (number, before) or x["copies"] > 1:
                flags[number][before] = flags[seen[0]][seen[1]] = True
                again.add(stretch)
    found = [(x["anchor"], x["surroundings"], x["copies"], runs, None)
             for x, row in zip(contexts, flags) if (runs := _runs(row))]
    for stretch, (number, before) in first.items():
        x = contexts[number]
        found.append((None, None, None, None, stretch) if stretch in again else
                     (x["anchor"], x["surroundings"], x["copies"], [{"low": before, "high": before}], stretch))
    return found


def expanded(contexts: list[dict], length: int) -> list[tuple]:
    """For whole groups of contexts, the runs of distances before the anchor at which a
    repeated stretch begins. Contexts of several copies take part twice."""
    contexts = list({(x["anchor"], x["surroundings"]): x for x in contexts}.values())
    doubled = contexts + [x for x in contexts if x["copies"] > 1]
    flags = repeated_stretches([x["left"] for x in doubled], [x["right"] for x in doubled], length)
    return [(x["anchor"], x["surroundings"], x["copies"], runs)
            for x, row in zip(contexts, flags) if (runs := _runs(row))]


def _parts(table: pa.Table):
    """Slices of whole groups, of about :data:`CONTEXTS_AT_ONCE` rows."""
    keys = table["anchor"].to_numpy()
    ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
    begin = 0
    while begin < len(keys):
        end = int(ends[min(np.searchsorted(ends, begin + CONTEXTS_AT_ONCE), len(ends) - 1)])
        yield table.slice(begin, end - begin)
        begin = end


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema)], schema=schema)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that spans cover, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    reached = -1
    for start, end in sorted(spans):
        if start > reached:
            kept.append(text[at:start])
            runs += 1
        reached = at = max(reached, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` (maximal runs removed) and ``kept`` (BINARY, the
    remaining bytes of the text in UTF-8) of every row of ``docs``.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same text or another. Null texts are empty. Rows that are equal in
    doc_id and text are copies of each other like any others.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc"), text.cast("binary").alias("text"))

    @F.pandas_udf("kept binary, n_spans bigint")
    def cleaned(column: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(x, 0) if found is None else without_spans(x, [(y["start"], y["end"]) for y in found])
                for x, found in zip(column, spans)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    spans = repeated_spans(texts.select("doc", "text"), length)
    return (texts.join(spans, "doc", "left")
            .select("doc_id", F.length("text").cast("bigint").alias("n_bytes"),
                    cleaned.asNondeterministic()("text", "spans").alias("clean"))
            .select("doc_id", "n_bytes", "clean.n_spans", "clean.kept"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` without its repeated passages of 400 bytes and more:
    lengths, runs removed, the remaining text and a digest of its bytes. In ``text``, a
    character that lost some of its bytes is replaced by U+FFFD."""
    clean = remove_repeated(read_table(spark, folder, "documents"), LENGTH)
    return clean.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                        "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
