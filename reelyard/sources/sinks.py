"""Replacing a set of tables as one unit.

Each run writes its tables into a new run folder and, once every write has
succeeded, drops a commit marker there.  Readers take the newest committed run, so
a failed run leaves the previous tables readable and a rerun never mixes old and
new files.  Listing and the marker go through the Hadoop file system of the path,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
RUNS = "runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_run_id() -> str:
    """Run ids sort by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table_set(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    run_id: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` under a new run of ``root`` and commit it; returns the run folder."""
    run = f"{root.rstrip('/')}/{RUNS}/{run_id or new_run_id()}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{run}/{name}")
    commit_run(spark, run)
    return run


def commit_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder as complete, which makes it the one that readers take."""
    fs, marker = _fs(spark, f"{run}/{COMMIT_MARKER}")
    fs.create(marker, True).close()


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Committed run folders of ``root``, oldest first."""
    fs, runs = _fs(spark, f"{root.rstrip('/')}/{RUNS}")
    if not fs.exists(runs):
        return []
    found = []
    for status in fs.listStatus(runs):
        if status.isDirectory():
            path = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER)):
                found.append(path.toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def current_run(spark: SparkSession, root: str) -> str:
    runs = committed_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no committed tables under {root}")
    return runs[-1]


def tables_in(spark: SparkSession, run: str) -> list[str]:
    """Names of the tables that a run folder holds."""
    fs, path = _fs(spark, run)
    return sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named table of the newest committed run."""
    return spark.read.parquet(f"{current_run(spark, root)}/{name}")
