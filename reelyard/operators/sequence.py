"""Dense, gap-free row numbers over a global order without funnelling rows into one task.

A global ``row_number()`` window has no partition key, so Spark moves every row into a
single task.  Instead the rows are range-partitioned and sorted by the order, each
row learns its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits), and a table with
one row per partition carries the running count of rows in earlier partitions.  That
table is bounded by the number of shuffle partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def dense_sequence(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order given by ``order``.

    Rows that tie on every ordering column receive consecutive numbers in an
    unspecified order, so order by all output columns when ties must not matter.
    """
    # Both reads below must see the same partitions, so the sorted rows are stored once.
    ordered = df.orderBy(*order)
    tagged = (
        ordered.withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_rows"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_seq_part", F.coalesce(F.sum("_seq_rows").over(before), F.lit(0)).alias("_seq_offset"))
    within = F.col("_seq_mono") - F.shiftleft(F.col("_seq_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, F.lit(start).cast("long") + F.col("_seq_offset") + within)
        .drop("_seq_part", "_seq_mono", "_seq_offset")
    )
