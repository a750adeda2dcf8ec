import json
import os

from helpers import data_dir
from viewsmith import cli


def run(capsys, *argv):
    assert cli.main(list(argv)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_jobs_from_the_command_line(spark, scratch, capsys):
    sources = os.path.join(data_dir(), "sf0.001")
    store = f"{scratch}/store"
    assert run(capsys, "rebuild", "--sources", sources, "--store", store)["rows_written"] > 0
    refreshed = run(capsys, "refresh", "--sources", sources, "--store", store, "--batch-size", "10")
    assert refreshed["entries"] == 10
    drained = run(capsys, "drain", "--sources", sources, "--store", store)
    assert drained["entries"] > 0
    assert run(capsys, "drain", "--sources", sources, "--store", store)["entries"] == 0
    first = run(capsys, "sync", "--sources", sources, "--store", f"{scratch}/orders")
    assert first["run_id"] == 1 and first["rows_written"] > 0
    again = run(capsys, "sync", "--sources", sources, "--store", f"{scratch}/orders")
    assert again["rows_written"] == 0 and again["mark_after"] == first["mark_after"]
    checked = run(capsys, "check-log", "--sources", sources, "--store", f"{scratch}/checks")
    assert {v["rule"] for v in checked["violations"]} <= {"duplicate_key", "bad_value", "null_value"}


def test_catch_up_merge_and_compact_from_the_command_line(spark, scratch, capsys):
    sources = os.path.join(data_dir(), "sf0.001")
    caught = run(capsys, "catch-up", "--sources", sources, "--store", f"{scratch}/view")
    assert caught["entries"] > 0 and caught["rows_written"] > 0
    assert run(capsys, "catch-up", "--sources", sources, "--store", f"{scratch}/view")["entries"] == 0
    merged = run(capsys, "sync-merge", "--sources", sources, "--store", f"{scratch}/target")
    assert merged["rows_written"] > 0 and merged["run_id"] > 1
    assert run(capsys, "compact", "--sources", sources, "--store", f"{scratch}/target") == {"job": "compact"}


def test_stream_view_from_the_command_line(spark, scratch, capsys):
    sources = os.path.join(data_dir(), "sf0.001")
    assert run(capsys, "stream-view", "--sources", sources, "--store", f"{scratch}/view") == {"job": "stream-view"}
    from viewsmith.plans.chain_view import VIEW
    from viewsmith.sources.store import TableStore
    assert TableStore(spark, f"{scratch}/view").read(VIEW).count() > 0


def test_status_repair_and_order_stream_from_the_command_line(spark, scratch, capsys):
    where = ("--sources", os.path.join(data_dir(), "sf0.001"), "--store", f"{scratch}/view")
    added = run(capsys, "repair", *where)["added"]
    run(capsys, "compact-view", *where)
    tables = {t["table_name"]: t["row_count"] for t in run(capsys, "status", *where)["tables"]}
    assert tables["mv_joined"] == added > 0
    assert run(capsys, "stream-orders", *where[:3], f"{scratch}/orders") == {"job": "stream-orders"}
