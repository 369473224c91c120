"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A table written there cuts the lineage: tasks that are run again after an executor is
lost read it instead of repeating the steps before it.  The files stay until ``release``
is called, because results built on them are lazy; call it once the results are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.session import work_dir

SMALL = 16 << 20

_written: list[str] = []


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process has written."""
    jvm = spark.sparkContext._jvm
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def attach(rows: DataFrame, written: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join a table written by ``settle`` to ``rows`` without moving them, if it is small.

    Up to ``SMALL`` bytes on disk it is sent to every executor; a larger one is joined by a
    shuffle of both sides.
    """
    spark = rows.sparkSession
    conf, size = spark.sparkContext._jsc.hadoopConfiguration(), 0
    for file in written.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
        size += path.getFileSystem(conf).getFileStatus(path).getLen()
    return rows.join(F.broadcast(written) if size <= SMALL else written, keys, how)
