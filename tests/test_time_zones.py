"""Results must not depend on the session time zone: zoned timestamps are
compared as instants (epoch microseconds), zone-free ones as written."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import data_dir
from viewsmith.plans import chain_view, change_log, order_sync
from viewsmith.streaming import log_ingest

JOBS = {
    "rebuild_view": chain_view.rebuild_view,
    "watermark_sync": order_sync.watermark_sync,
    "backlog_age": change_log.backlog_age,
    "stream_log_volume": log_ingest.stream_log_volume,
}


def canonical(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType)
            else F.col(c).cast("string").alias(c) for c in df.columns]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_results_in_any_session_zone(spark, name):
    folder = os.path.join(data_dir(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(canonical(JOBS[name](spark, folder)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2] and results[0]
