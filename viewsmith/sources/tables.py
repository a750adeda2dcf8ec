"""Reading source tables with their declared schemas.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Tables are read with the declared schema so that a drifting file fails loudly
instead of silently changing a column type, and so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from viewsmith.model import ALL_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema."""
    spec = ALL_TABLES.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(folder, name))


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table in parallel over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel; single-table filters and the
    selected columns are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


class Sources:
    """Current versions of the source tables.

    ``given`` is a folder of tables, or DataFrames by table name that the caller loaded
    from elsewhere, such as a database. Where the store holds later changes of a table,
    they are applied to it.
    """

    def __init__(self, spark: SparkSession, given: str | Mapping[str, DataFrame] | None = None, store=None):
        self.spark = spark
        self.store = store
        self._folder = given if isinstance(given, str) else None
        self._loaded = {} if given is None or isinstance(given, str) else dict(given)

    def refresh(self) -> None:
        """Look for new files and commits, once per step of a long-running job."""
        if self._folder is not None:
            self._loaded.clear()
        if self.store is not None:
            self.store.state(refresh=True)

    def given(self, name: str) -> DataFrame | None:
        """The table as given, without the store's changes."""
        if name not in self._loaded and self._folder is not None:
            self._loaded[name] = read_table(self.spark, self._folder, name)
        return self._loaded.get(name)

    def table(self, name: str) -> DataFrame:
        given = self.given(name)
        if self.store is not None and self.store.has(name):
            return self.store.read(name, base=given)
        if given is None:
            raise KeyError(f"no source for table {name!r}")
        return given

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)
