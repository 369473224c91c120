"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``: the documents that the stage before kept, and the folder
with the raw tables.  All but the last return the columns of ``documents``.  ``run`` applies them
in order and writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.jobs import tokenizer_file
from reelyard.llm.mixing import taken_words
from reelyard.llm.near_dup import near_duplicates
from reelyard.llm.packing import pack_documents
from reelyard.llm.quality import fit_quality, score_quality
from reelyard.llm.repeats import remove_repeats
from reelyard.llm.work import attach, settle

QUALITY = 0.5
_READ = ["doc_id", "text", "source"]


def _packed(docs: DataFrame) -> DataFrame:
    """Columns that no operator reads go into one, so that their names can't clash with those an operator adds."""
    return docs.select(*_READ, F.struct(F.lit(0).alias("_none"), *[F.col(f"`{c}`") for c in docs.columns if c not in _READ]).alias("_others"))


def _unpacked(columns: list[str]) -> list[Column]:
    return [F.col(c) if c in _READ else F.col(f"_others.`{c}`") for c in columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the table ``labels``."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(_packed(docs), model).where(F.col("score") >= QUALITY).select(*_unpacked(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    copies = settle(near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct(), "pipeline/copies")
    return attach(docs, copies, ["doc_id"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that earlier documents have; documents left empty by this go."""
    cut = remove_repeats(_packed(docs), as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    shorter = cut.withColumn("text", text).select(*_unpacked(docs.columns), (F.col("n_removed") > 0).alias("_cut"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        shorter = shorter.withColumn("n_chars", F.when(F.col("_cut"), length).otherwise(F.col("n_chars")))
    return shorter.drop("_cut")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times.

    Documents without an id are mixed one by one like all others.
    """
    # Their row numbers are written, as a second reading could number them differently.
    nameless = docs.where("doc_id is null").withColumn("_key", F.concat(F.lit("row "), F.monotonically_increasing_id()))
    named = docs.where("doc_id is not null").withColumn("_key", F.col("doc_id").cast("string"))
    keyed = named.unionByName(settle(nameless, "pipeline/nameless"))
    taken = taken_words(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    times = taken.where("size > 0").select(F.col("doc_id").alias("_key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    often = settle(times.where("_times > 0").groupBy("_key").agg(F.max("_times").alias("_times")), "pipeline/times")
    repeated = attach(keyed, often, ["_key"], "inner").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, in pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=True, kept=200_000)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, root), "pipeline/stage")
    return docs
