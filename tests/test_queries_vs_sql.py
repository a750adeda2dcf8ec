"""Every query whose result plain SQL can state, compared with that SQL (run in
DuckDB over the same files) on the sf0.01 tables and on the odd tables, which
carry nulls, repeated rows and repeated keys."""

import os

import pytest

from helpers import data_dir, assert_same, duck
from viewsmith.plans import chain_tables, chain_view, change_log, checks, deletes, order_sync, paths, source_marks
from viewsmith.streaming import debounce, log_ingest, order_stream, sales_totals, view_maintenance

CASES = {
    "rebuild_view": (chain_view.rebuild_view, chain_view.REBUILT_VIEW_SQL, ()),
    "refresh_view": (chain_view.refresh_view, chain_view.REFRESHED_BATCH_ROWS_SQL, ()),
    "drain_change_log": (chain_view.drain_change_log, chain_view.DRAINED_ROWS_SQL, ()),
    "impacted_keys": (chain_view.impacted_keys, chain_view.PENDING_IMPACT_SQL, ()),
    "change_fanout": (chain_view.change_fanout, chain_view.PENDING_FANOUT_SQL, ()),
    "fanout_by_root": (chain_view.fanout_by_root, chain_view.ROOT_FANOUT_SQL, ()),
    "view_dropped_leaves": (chain_view.view_dropped_leaves, chain_view.DROPPED_LEAVES_SQL, ()),
    "next_change_batch": (chain_view.next_change_batch, chain_view.NEXT_BATCH_SQL, ()),
    "status_report": (chain_view.status_report, chain_view.STATUS_SQL, ()),
    "apply_chain_updates": (chain_tables.apply_chain_updates, chain_tables.UPDATED_VALUES_SQL, ()),
    "cascade_delete": (chain_tables.cascade_delete, chain_tables.CASCADE_FROM_ROOT_ONE_SQL, ()),
    "sample_rows": (chain_tables.sample_rows, chain_tables.HASH_SAMPLE_SQL, ()),
    "dedup_change_log": (change_log.dedup_change_log, change_log.DEDUPED_LOG_SQL, ()),
    "backlog_age": (change_log.backlog_age, change_log.BACKLOG_AGE_SQL, ()),
    "late_log_entries": (change_log.late_log_entries, change_log.LATE_ENTRIES_SQL, ()),
    "change_counts": (change_log.change_counts, change_log.CHANGE_COUNTS_SQL, ()),
    "constraint_check_orders": (checks.constraint_check_orders, checks.ORDER_VIOLATIONS_SQL, ()),
    "constraint_check_chain": (checks.constraint_check_chain, checks.CHAIN_VIOLATIONS_SQL, ()),
    "constraint_check_log": (checks.constraint_check_log, checks.LOG_VIOLATIONS_SQL, ()),
    "top_fanout_keys": (checks.top_fanout_keys, checks.TOP_FANOUT_SQL, ()),
    "order_denormalize": (order_sync.order_denormalize, order_sync.DENORMALIZED_LINES_SQL, ()),
    "watermark_sync": (order_sync.watermark_sync, order_sync.FIRST_SYNC_ROWS_SQL, ()),
    "incremental_sync": (order_sync.incremental_sync, order_sync.INCREMENTAL_SYNC_ROWS_SQL, ()),
    "sync_upsert": (order_sync.sync_upsert, order_sync.MERGED_TARGET_SQL, ()),
    "compact_analytics": (order_sync.compact_analytics, order_sync.COMPACTED_TARGET_SQL, ()),
    "compact_analytics_reference_key": (order_sync.compact_analytics_reference_key,
                                        order_sync.COMPACTED_ON_REFERENCE_KEY_SQL, ()),
    "cluster_analytics": (order_sync.cluster_analytics, order_sync.CLUSTERED_TARGET_SQL, ()),
    "target_type_violations": (order_sync.target_type_violations, order_sync.TYPE_VIOLATIONS_SQL, ()),
    "unjoined_orders": (order_sync.unjoined_orders, order_sync.UNJOINED_SQL, ()),
    "analytics_drift": (order_sync.analytics_drift, order_sync.DRIFT_SQL, ()),
    "sync_run_counts": (order_sync.sync_run_counts, order_sync.RUN_COUNTS_SQL, ()),
    "sync_delta_by_source": (order_sync.sync_delta_by_source, order_sync.DELTA_BY_SOURCE_SQL, ()),
    "sales_report": (order_sync.sales_report, order_sync.SALES_REPORT_SQL, ()),
    "propagate_deletes": (deletes.propagate_deletes, deletes.OBSOLETE_KEYS_SQL, ()),
    "ancestor_paths": (paths.ancestor_paths, paths.CURRENT_PATHS_SQL, ()),
    "source_marks": (source_marks.source_marks, source_marks.COVERED_TIMES_SQL, ()),
    "debounced_refresh": (debounce.debounced_refresh, debounce.BURSTS_SQL, ()),
    "catch_up": (chain_view.catch_up_view, chain_view.CAUGHT_UP_VIEW_SQL, ()),
    "repair_view": (chain_view.repair_view, chain_view.REPAIRED_VIEW_SQL, ()),
    "live_status": (chain_view.live_status, chain_view.LIVE_STATUS_SQL, ()),
    "resync_skipped": (order_sync.resync_skipped, order_sync.RESYNCED_ROWS_SQL, ()),
    "sync_mark_history": (order_sync.sync_mark_history, order_sync.MARK_HISTORY_SQL, ()),
    "line_history": (order_sync.line_history, order_sync.LINE_HISTORY_SQL, ()),
    "stream_sales_totals": (sales_totals.stream_sales_totals, sales_totals.SALES_TOTALS_SQL, ()),
    "stream_dedup_change_log": (log_ingest.stream_dedup_change_log, change_log.DEDUPED_LOG_SQL, ()),
    "stream_change_counts": (log_ingest.stream_change_counts, change_log.CHANGE_COUNTS_SQL, ()),
    "stream_log_volume": (log_ingest.stream_log_volume, change_log.HOURLY_VOLUME_SQL, ()),
    # The micro-batch time is not fixed, so synced_at is left out of these two.
    "stream_view_maintenance": (view_maintenance.stream_view_maintenance, chain_view.DRAINED_ROWS_SQL,
                                ("synced_at",)),
    "stream_order_sync": (order_stream.stream_order_sync,
                          f"SELECT * EXCLUDE (run_id) FROM ({order_sync.FIRST_SYNC_ROWS_SQL})",
                          ("synced_at",)),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {name: duck(os.path.join(data_dir(), name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, connections, name, folder):
    fn, sql, drop = CASES[name]
    assert_same(fn(spark, os.path.join(data_dir(), folder)), connections[folder], sql, drop)


@pytest.mark.parametrize("folder", FOLDERS)
def test_impact_estimate_within_bounds(spark, connections, folder):
    row = chain_view.impact_estimate(spark, os.path.join(data_dir(), folder)).collect()[0]
    exact = connections[folder].sql(chain_view.IMPACT_SHARE_SQL).fetchall()[0]
    assert abs(row.impacted - exact[0]) <= 0.05 * exact[0]
    assert row.leaves == exact[1]
    assert abs(row.share - exact[2]) <= 0.10 * exact[2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_latency_within_sketch_error(spark, connections, folder):
    got = {r.source_table: r for r in change_log.refresh_latency(spark, os.path.join(data_dir(), folder)).collect()}
    exact = connections[folder].sql(change_log.REFRESH_LATENCY_SQL).fetchall()
    assert sorted(got) == sorted(r[0] for r in exact)
    for table, processed, p50_low, p50_high, p95_low, p95_high, top in exact:
        row = got[table]
        assert row.processed == processed and abs(row.max_seconds - top) < 1e-6
        assert p50_low - 1e-6 <= row.p50_seconds <= p50_high + 1e-6
        assert p95_low - 1e-6 <= row.p95_seconds <= p95_high + 1e-6
