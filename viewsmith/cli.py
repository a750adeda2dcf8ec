"""Run one maintenance job, for spark-submit or a job scheduler.

    spark-submit --py-files viewsmith.zip -m viewsmith refresh \\
        --sources s3a://bucket/sources --store s3a://bucket/views

Every job prints one JSON line with its counts. The session comes from the
submitting environment (with the recommended settings added when absent); the
store folder must be visible to the whole cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from viewsmith.plans import chain_view, checks, order_sync
from viewsmith.plans.chain_view import ChainState
from viewsmith.plans.order_sync import OrderState
from viewsmith.session import build_session
from viewsmith.sources.store import TableStore
from viewsmith.sources.tables import Sources
from viewsmith.streaming import table_files
from viewsmith.streaming.order_stream import order_sync_stream
from viewsmith.streaming.view_maintenance import maintain_view

CHAIN_JOBS = ("rebuild", "refresh", "drain", "catch-up", "repair", "compact-view", "status", "stream-view")
ORDER_JOBS = ("sync", "sync-merge", "resync", "compact", "cluster", "stream-orders")
CHECK_JOBS = ("check-orders", "check-chain", "check-log")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="viewsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=CHAIN_JOBS + ORDER_JOBS + CHECK_JOBS)
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--store", required=True, help="folder of the job's table store")
    parser.add_argument("--batch-size", type=int, default=chain_view.DEFAULT_BATCH_SIZE)
    parser.add_argument("--run-ts", default=None, help="run time (default: now, UTC)")
    parser.add_argument("--log", default=None, help="folder that the change-log files or order lines arrive in")
    parser.add_argument("--checkpoint", default=None, help="stream checkpoint folder")
    parser.add_argument("--interval", default="30 seconds", help="how often a continuous stream looks for files")
    parser.add_argument("--continuous", action="store_true", help="keep the stream running")
    return parser.parse_args(argv)


def _stream(args: argparse.Namespace, query) -> dict:
    if args.continuous:
        query.awaitTermination()
    return {"job": args.job}


def run(args: argparse.Namespace, spark) -> dict:
    store = TableStore(spark, args.store)
    if args.job in CHAIN_JOBS:
        state = ChainState(spark, args.sources, store)
        if args.job == "rebuild":
            done = chain_view.rebuild(state, args.run_ts)
        elif args.job == "refresh":
            done = chain_view.refresh(state, args.batch_size, args.run_ts)
        elif args.job == "drain":
            done = chain_view.drain(state, args.batch_size, args.run_ts)
        elif args.job == "catch-up":
            done = chain_view.catch_up(state, run_ts=args.run_ts)
        elif args.job == "repair":
            return {"job": args.job, **chain_view.repair(state, args.run_ts).details}
        elif args.job == "compact-view":
            chain_view.compact(state)
            return {"job": args.job}
        elif args.job == "status":
            return {"job": args.job, "tables": [row.asDict() for row in chain_view.status(state).collect()]}
        else:
            path, glob = (args.log, None) if args.log else table_files(spark, args.sources, "change_triggers")
            return _stream(args, maintain_view(state, path, args.checkpoint or f"{args.store}/checkpoint", glob=glob,
                                               available_now=not args.continuous, processing_time=args.interval))
        return {"job": args.job, "entries": done.entries, "rows_written": done.rows_written}
    if args.job == "stream-orders":
        path, glob = (args.log, None) if args.log else table_files(spark, args.sources, "order_items")
        return _stream(args, order_sync_stream(
            Sources(spark, args.sources), store, path, args.checkpoint or f"{args.store}/checkpoint", glob=glob,
            available_now=not args.continuous, processing_time=args.interval))
    if args.job in ORDER_JOBS:
        state = OrderState(spark, args.sources, store, given_target=args.job not in ("sync", "resync"))
        steps = {"sync": order_sync.sync, "sync-merge": order_sync.sync_merge, "resync": order_sync.resync}
        if args.job in steps:
            step = steps[args.job]
            done = step(state, args.run_ts)
            return {"job": args.job, "run_id": done.run_id, "rows_written": done.rows_written,
                    "mark_before": done.mark_before, "mark_after": done.mark_after}
        (order_sync.compact if args.job == "compact" else order_sync.cluster)(state)
        return {"job": args.job}
    chosen = {"check-orders": checks.ORDER_CHECKS, "check-chain": checks.CHAIN_CHECKS,
              "check-log": (checks.LOG_CHECK,)}[args.job]
    counts = checks.run_checks(spark, Sources(spark, args.sources), chosen, store)
    return {"job": args.job, "violations": [row.asDict() for row in counts.collect()]}


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"viewsmith-{args.job}")
    print(json.dumps(run(args, spark), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
