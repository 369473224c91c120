"""Jobs over the metadata-service replies and the enriched catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators import enrichment as enr
from reelyard.operators.catalog import movie_catalog_upsert
from reelyard.operators.directors import film_directors
from reelyard.operators.ratings import mean_of, per_movie_stats
from reelyard.operators.search_index import film_words
from reelyard.plans import inputs, merges
from reelyard.session import work_dir
from reelyard.sources.sinks import read_current, write_table_set


def build_lookup_requests(spark: SparkSession, root: str, cap: int | None = enr.DEFAULT_LOOKUP_CAP) -> DataFrame:
    """Distinct requests (title, year, type) of the first ``cap`` catalogue lines."""
    return enr.lookup_requests(inputs.catalog(spark, root), cap)


def parse_lookup_replies(spark: SparkSession, root: str) -> DataFrame:
    """One metadata record per request that found a film."""
    return enr.parse_lookup_replies(inputs.replies(spark, root))


def clean_box_office(spark: SparkSession, root: str) -> DataFrame:
    """Box-office texts of hit replies as exact money amounts."""
    return enr.clean_box_office(inputs.replies(spark, root))


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalogue request with what the stored replies say about it."""
    return enr.lookup_outcomes(inputs.catalog(spark, root), inputs.replies(spark, root))


def lookup_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and reply rows per lookup outcome."""
    return enr.lookup_outcome_summary(lookup_outcomes(spark, root))


def enriched_catalog(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    return enr.enrich_catalog(inputs.catalog(spark, root), inputs.replies(spark, root), cap)


def movie_enrichment_full_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the movies table under ``store`` as one unit, with every catalogue line looked up (no cap)."""
    store = store or work_dir(spark, "movies-refresh")
    write_table_set(spark, {"movies": enriched_catalog(spark, root, cap=None)}, store)
    return read_current(spark, store, "movies")


def imdb_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """External ids attached to more than one catalogue film."""
    pairs = (
        enriched_catalog(spark, root)
        .where(F.col("imdb_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("imdb_id", "movie_id")
        .distinct()
    )
    return (
        pairs.groupBy("imdb_id")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("movie_count") >= 2)
    )


def director_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films per director text across the fully enriched catalogue."""
    return (
        enriched_catalog(spark, root)
        .where(F.col("director").isNotNull())
        .groupBy("director")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
    )


def _rated_pairs(pairs: DataFrame, key: str, valid: DataFrame) -> DataFrame:
    """Per ``key``: distinct films, their valid ratings and mean (films joined once each)."""
    stats = per_movie_stats(valid)
    joined = pairs.join(stats, "movie_id", "left")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("rating_count"),
        mean_of(F.sum("rating_sum"), F.sum("n_rated")).alias("average_rating"),
    )


def director_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid rating of each director's films."""
    pairs = (
        enriched_catalog(spark, root)
        .where(F.col("director").isNotNull() & F.col("movie_id").isNotNull())
        .select("director", "movie_id")
        .distinct()
    )
    return _rated_pairs(pairs, "director", inputs.valid(spark, root))


def certificate_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid rating of films per age certificate."""
    pairs = (
        enriched_catalog(spark, root)
        .where(F.col("rated").isNotNull() & F.col("movie_id").isNotNull())
        .select("rated", "movie_id")
        .distinct()
    )
    return _rated_pairs(pairs, "rated", inputs.valid(spark, root))


def box_office_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total and largest box office per release year, exact to the cent."""
    triples = (
        enriched_catalog(spark, root)
        .select("movie_id", "release_year", "box_office")
        .where(F.col("movie_id").isNotNull() & F.col("release_year").isNotNull() & F.col("box_office").isNotNull())
        .distinct()
    )
    return triples.groupBy("release_year").agg(
        F.count_distinct("movie_id").alias("movie_count"),
        F.sum("box_office").cast("decimal(30,2)").alias("total_box_office"),
        F.max("box_office").alias("max_box_office"),
    )


def director_tables_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the tables of directors and of their films under ``store``; returns the links with names."""
    credits = film_directors(enriched_catalog(spark, root))
    return merges.replace_directors(spark, store or work_dir(spark, "directors"), credits)


def film_mart_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the wide film table behind dashboards under ``store``."""
    store = store or work_dir(spark, "film-mart")
    films, stats = movie_catalog_upsert(inputs.catalog(spark, root)), per_movie_stats(inputs.valid(spark, root))
    write_table_set(spark, {"film_mart": enr.film_mart(films, inputs.replies(spark, root), stats)}, store)
    return read_current(spark, store, "film_mart")


def film_search_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the word index of the film search under ``store``.

    Rows are stored in order of word and film, so a search for a word reads only the files and blocks whose
    range of words includes it.
    """
    store = store or work_dir(spark, "search-index")
    ordered = film_words(enriched_catalog(spark, root)).orderBy("word", "movie_id")
    write_table_set(spark, {"film_words": ordered}, store)
    return read_current(spark, store, "film_words").select("word", "movie_id", "in_title", "in_plot", "film_count")
