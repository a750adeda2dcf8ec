"""A task that dies on its first attempt is retried; what the store commits and
the row count it observes while writing must be exact, with no lost or doubled
rows. Runs in its own Spark process, because task retries in local mode need a
master that allows them."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import sys, tempfile
    sys.path.insert(0, {repo!r})
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from viewsmith.sources.store import TableStore

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())

    def flaky(batches):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")
        yield from batches

    rows = spark.range(0, 10000, numPartitions=4).mapInArrow(flaky, "id bigint")
    store = TableStore(spark, {root!r})
    staged = store.write("numbers", rows, kind="snapshot")
    back = store.read("numbers")
    print("RESULT", staged.rows, back.count(), back.distinct().count())
""")


def test_retried_task_keeps_rows_and_counts_exact(scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = SCRIPT.format(repo=repo, root=f"{scratch}/store")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    result = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    assert result, done.stderr[-2000:]
    assert result[0].split()[1:] == ["10000", "10000", "10000"]
    assert "task lost on purpose" in done.stderr
