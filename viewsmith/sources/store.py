"""A folder of Parquet tables whose changes become visible all at once.

Plain Parquet has no atomic overwrite, upsert or change of several tables, yet the jobs
need all three: a rebuilt view must replace the old one only once it is complete, and a
refresh must upsert view rows and acknowledge change entries together. So data files are
written first, to a folder that nobody reads yet. A commit then writes one small file
that lists the current files of every table; readers open only the newest such file.

A table that takes upserts is hashed by its key into buckets, each a folder of plain
Parquet files. An upsert writes the buckets anew that hold its keys, and the next commit
lists these in place of the old ones; files of all other buckets stay as they are, and
readers never merge anything. A ``delete`` of keys works alike. ``append`` adds rows,
``snapshot`` replaces all of them.

One writer per store is assumed. Files of failed or empty writes are never listed. Where
Delta Lake or Iceberg is available, ``MERGE INTO`` plays the same role.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewsmith.operators.orders import keyed_upsert
from viewsmith.session import work_root

KINDS = ("snapshot", "append", "upsert", "delete")
BUCKET = "_bucket"
MOST_BUCKETS = 8192  # a commit lists each of them


@dataclass
class Staged:
    """Data files written for ``table`` but not yet committed. Of an upsert or
    delete, ``path`` has the rows it was given, and ``layout`` the buckets as they are after it."""

    table: str
    path: str
    kind: str
    key: str | None
    metrics: dict = field(default_factory=dict)
    schema: T.StructType | None = None
    layout: dict | None = None

    @property
    def rows(self) -> int:
        return int(self.metrics.get("rows", 0) or 0)


class TableStore:
    """``rows_per_bucket`` sets how many buckets a table gets with its first upsert or delete,
    and again once its buckets have grown to twice that size."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._state: dict | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "TableStore":
        """A new, empty store for one job under the session's shared work folder."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{work_root(spark)}/viewsmith/{job}-{stamp}-{uuid.uuid4().hex[:8]}")

    # ------------------------------------------------------------ current state
    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def state(self, refresh: bool = False) -> dict:
        """What the newest commit lists: the files of each table, properties, and the last
        micro-batch of each stream. ``refresh`` looks for commits of other processes."""
        if self._state is None or refresh:
            folder, fs = self._path("_commits")
            names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            newest = max((n for n in names if n.endswith(".json")), default=None)
            self._state = {"version": 0, "tables": {}, "properties": {}, "batches": {}}
            if newest:
                path, fs = self._path(f"_commits/{newest}")
                stream = fs.open(path)
                try:
                    self._state = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
        return self._state

    def has(self, table: str) -> bool:
        return table in self.state()["tables"]

    def latest_property(self, name: str):
        return self.state()["properties"].get(name)

    def has_batch(self, batch: tuple[str, int]) -> bool:
        """Whether a stream's micro-batch ``(query id, number)`` was committed before."""
        return self.state(refresh=True)["batches"].get(batch[0], -1) >= batch[1]

    def commit(self, staged: list[Staged], batch: tuple[str, int] | None = None,
               properties: dict | None = None) -> None:
        """Publish staged writes together, with ``properties`` that must change with them
        (such as a sync mark) and the micro-batch that they come from."""
        state = copy.deepcopy(self.state())
        state["version"] += 1
        for part in staged:
            if part.kind in ("upsert", "delete"):
                if part.layout:
                    state["tables"][part.table] = {"whole": True, "parts": [], **part.layout}
                continue
            table = state["tables"].setdefault(part.table, {"whole": False, "parts": []})
            if part.kind == "snapshot":
                table.clear()
                table.update(whole=True, parts=[])
            table["parts"].append(part.path)
            table["schema"] = part.schema.jsonValue()
        state["properties"].update(properties or {})
        if batch:
            state["batches"][batch[0]] = batch[1]
        self._publish(state)
        self._state = state

    def _publish(self, state: dict) -> None:
        temporary, fs = self._path(f"_commits/_{uuid.uuid4().hex}")
        target, _ = self._path(f"_commits/{state['version']:020d}.json")
        out = fs.create(temporary, False)
        try:
            out.write(bytearray(json.dumps(state).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(target) or not fs.rename(temporary, target):
            fs.delete(temporary, False)
            raise RuntimeError(f"commit {state['version']} of {self.root} was taken by another writer")

    # ------------------------------------------------------------ writing
    def stage(self, table: str, df: DataFrame, kind: str = "snapshot", key: str | None = None,
              metrics: dict[str, Column] | None = None, columns: list[str] | None = None,
              base: DataFrame | None = None, gone: DataFrame | None = None) -> Staged:
        """Write ``df`` to a new data folder of ``table`` without publishing it.

        ``metrics`` are aggregate columns observed while writing (no second pass);
        a row count is always observed as ``rows``. When ``columns`` is given, the
        metrics see all of ``df`` but only those columns are written. An upsert replaces
        the rows that have a ``key`` of ``df``, and a delete removes them, also those of
        ``base`` (see :meth:`read`). An upsert also removes the keys in ``gone``.
        """
        if kind not in KINDS:
            raise ValueError(f"unknown commit kind {kind!r}")
        if kind in ("upsert", "delete") and not key:
            raise ValueError(f"{kind} needs a key column")
        exprs = {"rows": F.count(F.lit(1)), **(metrics or {})}
        seen = Observation(f"{table}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(seen, *[expr.alias(name) for name, expr in exprs.items()])
        if columns is not None:
            observed = observed.select(*columns)
        # The number puts the folders of a table in the order of their commits.
        path = f"{self.root}/data/{table}/{self.state()['version'] + 1:020d}-{uuid.uuid4().hex}"
        observed.write.parquet(path)
        staged = Staged(table, path, kind, key, dict(seen.get), observed.schema)
        if kind == "delete" and staged.rows:
            staged.layout = self._rewritten_buckets(staged, None, self.read_staged(staged).select(key), base)
        elif kind == "upsert" and (staged.rows or gone is not None):
            staged.layout = self._rewritten_buckets(staged, self.read_staged(staged), gone, base)
        return staged

    def _rewritten_buckets(self, staged: Staged, new: DataFrame | None, gone: DataFrame | None,
                           base: DataFrame | None) -> dict:
        """Write the buckets of all rows that are new or gone, and list all buckets."""
        key, table = staged.key, self.state()["tables"].get(staged.table, {})
        if table.get("key") == key and not table.get("crowded"):
            count, files = table["buckets"], dict(table["files"])
            loose = self._files(table, table["parts"])  # appended since
            changed = reduce(DataFrame.unionByName, [rows.select(key) for rows in (new, gone, loose) if rows is not None])
            touched = {r[0] for r in changed.select(_bucket_of(key, count)).distinct().collect()}  # at most all buckets
            old = [f"{files.pop(str(i))}/{BUCKET}={i}" for i in touched if str(i) in files]
            current = [rows for rows in (self._files(table, old), loose) if rows is not None]
        else:
            current = [self.read(staged.table, base=base)] if table or base is not None else []
            rows = staged.rows + sum(df.count() for df in current)
            count, files = max(1, min(MOST_BUCKETS, -(-rows // self.rows_per_bucket))), {}
        if not current:
            schema = T.StructType.fromJson(table["schema"]) if table else staged.schema
            current = [self.spark.createDataFrame([], schema)]
        merged = reduce(DataFrame.unionByName, current)
        if gone is not None:
            merged = merged.join(gone.select(key), key, "left_anti").select(*merged.columns)
        if new is not None:
            merged = keyed_upsert(merged, new, key)
        folder, seen = f"{staged.path}-buckets", Observation(f"buckets-{uuid.uuid4().hex[:8]}")
        (merged.observe(seen, F.count(F.lit(1)).alias("rows")).withColumn(BUCKET, _bucket_of(key, count)).repartition(BUCKET)
         .write.partitionBy(BUCKET).parquet(folder))
        path, fs = self._path(folder.removeprefix(self.root + "/"))
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        new_files = {name.partition("=")[2]: folder for name in names if name.startswith(f"{BUCKET}=")}
        # Keys are hashed, so the buckets written now are about as large as the others.
        crowded = bool(new_files) and count < MOST_BUCKETS and (
            seen.get["rows"] > 2 * self.rows_per_bucket * len(new_files))
        return {"key": key, "buckets": count, "files": files | new_files, "crowded": crowded,
                "schema": merged.schema.jsonValue()}

    def read_staged(self, *staged: Staged) -> DataFrame:
        """Read back what :meth:`stage` wrote (committed or not), without schema inference."""
        return self.spark.read.schema(staged[0].schema).parquet(*[part.path for part in staged])

    def discard(self, staged: Staged) -> None:
        """Remove a staged folder that this store wrote and never committed."""
        path, fs = self._path(staged.path.removeprefix(self.root + "/"))
        fs.delete(path, True)

    @contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """A function that writes a table and reads it back, so that Spark knows its size
        when it plans the joins that follow. The files go when the block ends."""
        parts: list[Staged] = []

        def written(df: DataFrame) -> DataFrame:
            parts.append(self.stage("scratch", df, kind="append"))
            return self.read_staged(parts[-1])

        try:
            yield written
        finally:
            for part in parts:
                self.discard(part)

    def write(self, table: str, df: DataFrame, kind: str = "snapshot", key: str | None = None,
              skip_empty: bool = False, batch: tuple[str, int] | None = None,
              base: DataFrame | None = None) -> Staged | None:
        """Stage and commit one table. With ``skip_empty``, an empty result is not committed."""
        staged = self.stage(table, df, kind, key, base=base)
        if skip_empty and staged.rows == 0:
            self.discard(staged)
            return None
        self.commit([staged], batch)
        return staged

    # ------------------------------------------------------------ reading
    def read(self, table: str, schema: T.StructType | str | None = None,
             base: DataFrame | None = None) -> DataFrame:
        """Current rows of ``table``. ``base`` holds its rows before its first commit here,
        for a table kept elsewhere; ``schema`` describes it while it has none."""
        if not self.has(table):
            if base is None and schema is None:
                raise KeyError(f"table {table!r} has no commits in {self.root}")
            return base if base is not None else self.spark.createDataFrame([], schema)
        stored = self.state()["tables"][table]
        buckets = [f"{folder}/{BUCKET}={i}" for i, folder in stored.get("files", {}).items()]
        rows = self._files(stored, buckets + stored["parts"])
        if rows is None:  # every one was deleted
            rows = self.spark.createDataFrame([], T.StructType.fromJson(stored["schema"]))
        return rows if stored["whole"] or base is None else base.unionByName(rows)

    def _files(self, table: dict, paths: list[str]) -> DataFrame | None:
        return self.spark.read.schema(T.StructType.fromJson(table["schema"])).parquet(*paths) if paths else None


def _bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias(BUCKET)
