"""The text and vector jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job takes ``(spark, root)``, reads whole tables and returns one row per document, piece,
vector or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.align import align_tokens, link_support
from reelyard.llm.licences import scan_licences
from reelyard.llm.mixing import taken_words
from reelyard.llm.near_dup import near_duplicates
from reelyard.llm.near_vectors import near_duplicate_vectors
from reelyard.llm.nearest import nearest_neighbours
from reelyard.llm.packing import pack_documents
from reelyard.llm.periodic import longest_run, periodic_runs
from reelyard.llm.quality import fit_quality, score_quality
from reelyard.llm.repeats import remove_repeats
from reelyard.llm.scoring import score_texts
from reelyard.llm.sharding import deal_into_shards
from reelyard.llm.token_files import ids_crc32, read_token_files, write_token_files
from reelyard.llm.work import settle
from reelyard.session import work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _held_out(parts: int) -> F.Column:
    """Rows kept from training: one in ``parts``, by the checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes of every document."""
    return taken_words(_documents(spark, root))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every text; a seventh of the documents is kept from training."""
    return score_texts(_documents(spark, root).withColumn("held_out", F.coalesce(_held_out(7), F.lit(False))))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 0.93)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(_documents(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text, learned from the labels of three quarters of the documents."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    model = fit_quality(docs, labels.where(~_held_out(4)))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document to token files and read back where it lies and what it holds."""
    path = work_dir(spark, "token-files")
    write_token_files(_documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, path).select("doc_id", "start", tokens.alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more."""
    return near_duplicates(_documents(spark, root), percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cut = remove_repeats(_documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=1)


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and checksums of all its runs and of what is left without repeats."""
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs).withColumn("best", longest_run())
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual its links are in the corpus."""
    aligned = align_tokens(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    checked = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return link_support(settle(aligned.withColumn("groups_sha256", checked).drop("groups"), "alignment/documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size."""
    dealt = deal_into_shards(_documents(spark, root), shards=40)
    return dealt.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
