"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_time(*cols: str | Column) -> Column:
    """Latest of several timestamps, skipping nulls; null only when all are null."""
    return F.greatest(*[col(c) for c in cols])


def now_text() -> str:
    """The current UTC wall-clock time as ``YYYY-MM-DD HH:MM:SS`` (whole seconds)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def run_stamp_ntz(run_ts: str) -> Column:
    """A run's timestamp as a zone-free literal. Taken once per run, so every row
    of the run carries the same value."""
    return F.lit(run_ts).cast("timestamp_ntz")


def run_stamp_utc(run_ts: str) -> Column:
    """A run's timestamp as an instant, reading ``run_ts`` as UTC wall-clock time
    whatever the session zone is."""
    return F.lit(f"{run_ts}Z").cast("timestamp")


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def whole_seconds(c: str | Column) -> Column:
    """Cut a TIMESTAMP_NTZ to whole seconds. Goes through the zone-free text form,
    because ``date_trunc`` converts through the session zone."""
    return F.to_timestamp_ntz(F.substring(col(c).cast("string"), 1, 19))


def change_label(table: str | Column, key: str | Column, suffix: str | Column) -> Column:
    """``{table}_{key}_{suffix}``; null when any part is null."""
    return F.concat(col(table), F.lit("_"), col(key).cast("string"), F.lit("_"), col(suffix))


def stable_hash(seed: int, c: str | Column) -> Column:
    """A 60-bit hash of ``seed`` and a key, identical in Spark and DuckDB:
    the first 15 hex digits of md5("{seed}:{key}") as a BIGINT."""
    text = F.concat(F.lit(f"{seed}:"), col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def sql_with_naive_times(sql: str, columns: list[str]) -> str:
    """Wrap a SQL statement so zoned timestamp columns come out as UTC wall-clock
    TIMESTAMP values, as Spark returns TIMESTAMP columns to Python."""
    replaced = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
