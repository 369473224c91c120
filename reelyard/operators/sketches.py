"""Approximate answers from mergeable sketches.

Sketches are built per partition and merged, so each query reads the feed once and
ships sketches rather than rows:

* distinct raters: HyperLogLog sketches per film;
* medians and quantiles: KLL sketches, built per film and merged per genre, so a
  genre's sketch is assembled from one small sketch per film instead of every
  rating repeated for every genre;
* heavy hitters: a Misra-Gries summary of at most ``capacity`` counters per
  partition, which undercounts any film by at most (lines / (capacity + 1)).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14
KLL_K = 2000
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_per_key(rows: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """Estimated distinct ``item`` per ``key`` (about 0.8% standard error)."""
    return rows.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), HLL_LG_K)).alias(name)
    )


def kll_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """A KLL sketch of ``value`` and the exact row count per ``key``."""
    return rows.groupBy(key).agg(
        F.kll_sketch_agg_double(F.col(value).cast("double"), KLL_K).alias("sketch"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_median_by_group(per_key: DataFrame, links: DataFrame, key: str, group: str) -> DataFrame:
    """Median per ``group`` by merging the per-key sketches of its linked keys."""
    merged = per_key.join(links, key).groupBy(group).agg(
        F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n").alias("rating_count")
    )
    return merged.select(
        group,
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_rating"),
        "rating_count",
    )


def approx_quantiles(values: DataFrame, column: str, probabilities=QUANTILE_PROBABILITIES) -> DataFrame:
    """One row per probability ``p``: an estimate of the p-quantile of ``column`` and the row count."""
    summary = values.agg(
        F.kll_sketch_agg_bigint(F.col(column).cast("long"), KLL_K).alias("sketch"),
        F.count(F.lit(1)).alias("user_count"),
    )
    estimates = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(p))).alias("value"))
            for p in probabilities
        ]
    )
    return summary.select(F.explode(estimates).alias("q"), "user_count").select("q.p", "q.value", "user_count")


def misra_gries(keys: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries plus each partition's line count.

    Output rows are ``(key, count)``; the row with a null key carries the number of
    lines the partition read.  Summing counts per key over partitions gives
    estimates that undercount by at most (total lines / (capacity + 1)).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        lines = 0
        for batch in batches:
            values = batch[column].dropna()
            lines += len(batch)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype("int64"), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [lines]})
        yield pd.concat([out.astype({"key": "Int64"}), total], ignore_index=True)

    return keys.select(column).mapInPandas(summarise, "key long, count long")


def heavy_hitters(keys: DataFrame, column: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of all rows, estimated within ``error`` of the total.

    Returns ``key, approx_count, approx_share``.  Every key with at least ``share`` of
    the rows is listed and no key below ``share - error``.
    """
    capacity = int(1 / error) + 1
    merged = misra_gries(keys, column, capacity).groupBy("key").agg(F.sum("count").alias("approx_count"))
    # The merged summary has at most capacity rows per input partition, so one
    # window over all of it is bounded.
    total = F.sum(F.when(F.col("key").isNull(), F.col("approx_count"))).over(Window.partitionBy(F.lit(0)))
    with_total = merged.withColumn("lines", total)
    threshold = F.col("lines") * F.lit(share) - F.col("lines") / F.lit(capacity + 1)
    return with_total.where(F.col("key").isNotNull() & (F.col("approx_count") >= threshold)).select(
        "key", "approx_count", (F.col("approx_count") / F.col("lines")).alias("approx_share")
    )
