"""Structured Streaming versions of the maintenance jobs.

Sources are file streams of appended Parquet files read with the declared
schema. Every query keeps its progress in a checkpoint under the store's root,
so a stopped query resumes where it left off. Queries that write through the
store tag each commit with the query's own id, which lives in its checkpoint, and
the number of the micro-batch. A batch already committed is skipped, so one that is
replayed after a failure is applied once, and a new checkpoint starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewsmith.sources.tables import table_path


def table_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Where the files of ``table`` appear, and which names they have there (None: any):
    the folder ``<table>.parquet``, or the single file of that name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(folder, table), None) if status.isDirectory() else (folder, f"{table}.parquet")


def batch_tag(batch: DataFrame, batch_id: int) -> tuple[str, int]:
    """A name for a micro-batch that no other query or checkpoint gives to one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams that start from now on keep their state in RocksDB, so that it isn't
    bounded by the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appearing under ``path``.

    ``glob`` keeps only matching file names (for a folder that also holds other
    tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_query(writer, available_now: bool = True, processing_time: str = "30 seconds"):
    """Start a stream writer. With ``available_now`` it processes what is there and
    stops; otherwise it looks for new files every ``processing_time`` until stopped."""
    if not available_now:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
