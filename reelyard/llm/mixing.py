"""Mixing sources to target weights with a low-discrepancy schedule.

Slot i of the schedule has the point ``frac(i * golden ratio)``.  The sources share the unit
interval by their targets, and the slot belongs to the source whose stretch holds its point,
so every source is spread evenly over the whole mix.  The k-th slot of a source takes the
k-th block of that source: its documents are shuffled by hash, laid end to end, repeated as
often as needed and cut into blocks of equal size.  The last block ends at the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.work import settle

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
_BUCKETS = 256
_STRETCH = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``source, source_size, target``: how much of the total each source is to give.

    Sources in code-point order, null last, weigh ``weights`` in turn.  No target exceeds
    ``most`` times its source's size; what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("_n", F.row_number().over(ordered) - 1).withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap to weight.  The share per unit of weight is
    # what the others have left once all sources with a lower ratio have given their cap.
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), "_n")
    earlier, later = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_w").over(later)
    level = F.max("_share").over(everything)  # the share grows until the last cap is given, then falls
    return (
        weighed.withColumn("_share", share)
        .withColumn("target", F.least("_cap", level * F.col("_w")))
        .select("source", "source_size", "target")
    )


def _streams(sizes: DataFrame) -> DataFrame:
    """Where each document begins (``_at``) in its source's shuffled stream."""
    shuffled = sizes.withColumn("_hash", F.xxhash64("doc_id", F.lit("mix"))).withColumn("_bucket", F.shiftrightunsigned("_hash", 56))
    parts = shuffled.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("source", "_bucket").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        shuffled.withColumn("_within", F.coalesce(F.sum("size").over(order), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_at", F.col("_first") + F.col("_within"))
        .drop("_hash", "_bucket", "_within", "_first", "_s", "_b")
    )


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """``slot, source, block_no``: the source of every slot and the block that it takes.

    Slots beyond a source's last block are left out; a source that comes short of slots gets
    the missing ones at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    slots = math.ceil((total[0] or 0) / block) + 4 * total[1]
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    stretches = targets.select(
        "source", F.ceil(F.round("target") / block).alias("_blocks"), (F.sum("target").over(upto) / (total[0] or 1)).alias("_end"), (F.col("target") / (total[0] or 1)).alias("_width")
    )
    point = F.col("slot") * F.lit(GOLDEN) % 1
    drawn = spark.range(slots).withColumnRenamed("id", "slot").withColumn("_point", point)
    # One row per source: a dimension of the corpus, not its documents.
    here = (F.col("_point") < F.col("_end")) & (F.col("_point") >= F.col("_end") - F.col("_width"))
    owned = drawn.join(F.broadcast(stretches), here).withColumn("_part", F.floor(F.col("slot") / _STRETCH))
    parts = owned.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select(F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy("source", "_part").orderBy("slot")) - 1
    ranked = owned.withColumn("_k", number).join(firsts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
    regular = ranked.withColumn("block_no", F.col("_first") + F.col("_k")).where("block_no < _blocks").select("slot", "source", "block_no")
    given = regular.groupBy(F.col("source").alias("_s")).agg(F.count(F.lit(1)).alias("_given"))
    short = stretches.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("_s")), "left").withColumn("_given", F.coalesce("_given", F.lit(0)))
    missing = short.where("_blocks > _given").select(
        F.lit(slots).alias("slot"), "source", F.explode(F.sequence(F.col("_given"), F.col("_blocks") - 1)).alias("block_no")
    )
    return regular.unionByName(missing)


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block: int = 1024) -> DataFrame:
    """The mix in order: ``slot, source, block_no, doc_id, pass_no, start, taken, source_size, target``.

    ``sizes`` has ``doc_id, source, size``.  Each row is a run of ``taken`` words from word
    ``start`` of a document.  ``pass_no`` counts how often the source has begun anew; it stays
    below ``most``, so no document gives more than ``most`` times its size.  Null sources are a
    source of their own.  Empty documents give nothing.  Repeated runs give the same mix.
    """
    targets = settle(source_targets(sizes, weights, most), "mixing/targets")
    wanted = targets.select(F.col("source").alias("_s"), "source_size", "target", F.round("target").cast("long").alias("_want"))
    again = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("pass_no")
    placed = (
        _streams(sizes.where("size > 0"))
        .join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("_s")))
        .select("doc_id", "source", "size", "_at", "source_size", "target", "_want", again)
        .withColumn("_from", F.col("_at") + F.col("pass_no") * F.col("source_size"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_want")))
        .where("_from < _to")
    )
    cut = placed.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block))))
    start = F.greatest(F.col("_from"), F.col("_block") * block)
    runs = cut.withColumn("start", start - F.col("_from")).withColumn("taken", F.least(F.col("_to"), (F.col("_block") + 1) * block) - start)
    slots = schedule(targets, block).withColumnsRenamed({"source": "_slot_source"})
    return runs.join(slots, (F.col("_block") == F.col("block_no")) & F.col("source").eqNullSafe(F.col("_slot_source"))).select(
        "slot", "source", "block_no", "doc_id", "pass_no", "start", "taken", "source_size", "target"
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, written once for all later steps."""
    return settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing/sizes")


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block: int = 1024) -> DataFrame:
    """Per document ``doc_id, source, size, source_size, target, taken``: what the mix takes of it."""
    sizes = document_sizes(docs)
    mixed = mix_sources(sizes, weights, most, block).groupBy(F.col("doc_id").alias("_d"), F.col("source").alias("_s")).agg(F.sum("taken").alias("taken"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_t")
    return (
        sizes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_t")))
        .join(mixed, F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
