"""The full load: catalogue and ratings in, four analytics tables out.

``build_tables`` declares the four tables lazily; ``full_load`` writes them as one
unit (see ``reelyard.sources.sinks``).  ``load_csv`` goes all the way from the CSV files:
it asks the lookup service for the films it needs and then loads.  Nothing is written before every table has
been planned, and a failed write leaves the previous load readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.catalog import scan_movie_catalog
from reelyard.operators.enrichment import DEFAULT_LOOKUP_CAP, MOVIE_COLUMNS, enrich_catalog, lookup_requests
from reelyard.operators.genres import genre_dimension, movie_genre_bridge, split_genre_tokens
from reelyard.operators.ratings import scan_rating_files
from reelyard.sources.csv_files import read_catalog_csv, read_rating_csv
from reelyard.sources.lookup_service import Fetch, StoredAnswers, capture_replies
from reelyard.sources.sinks import committed_runs, read_current, tables_in, write_table_set

# Declared column types of the loaded tables.
TABLE_TYPES = {
    "movies": {
        "movie_id": "bigint",
        "imdb_id": "string",
        "title": "string",
        "release_year": "int",
        "director": "string",
        "plot": "string",
        "box_office": "decimal(20,2)",
        "rated": "string",
    },
    "ratings": {"user_id": "bigint", "movie_id": "bigint", "rating": "double", "timestamp": "bigint"},
    "genres": {"genre_id": "bigint", "genre_name": "string"},
    "movie_genres": {"movie_id": "bigint", "genre_id": "bigint"},
}


def typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in TABLE_TYPES[table].items()])


def build_tables(
    catalog: DataFrame, ratings: DataFrame, replies: DataFrame, cap: int | None = DEFAULT_LOOKUP_CAP
) -> dict[str, DataFrame]:
    """The four tables of a load, with declared types.

    ``catalog`` is the scanned catalogue, ``ratings`` the scanned rating lines (every
    line kept), ``replies`` the stored service replies.
    """
    tokens = split_genre_tokens(catalog)
    genres = genre_dimension(tokens)
    return {
        "movies": typed(enrich_catalog(catalog, replies, cap).select(*MOVIE_COLUMNS), "movies"),
        "ratings": typed(ratings, "ratings"),
        "genres": typed(genres, "genres"),
        "movie_genres": typed(movie_genre_bridge(tokens, genres), "movie_genres"),
    }


def full_load(
    spark: SparkSession,
    catalog: DataFrame,
    ratings: DataFrame,
    replies: DataFrame,
    root: str,
    cap: int | None = DEFAULT_LOOKUP_CAP,
) -> str:
    """Replace the four tables under ``root`` as one unit; returns the committed run folder."""
    return write_table_set(spark, build_tables(catalog, ratings, replies, cap), root)


def load_csv(
    spark: SparkSession,
    catalog_csv: str,
    ratings_csv: str,
    reply_store: str,
    fetch: Fetch | StoredAnswers,
    root: str,
    cap: int | None = DEFAULT_LOOKUP_CAP,
    calls_per_second: float = 20.0,
    requests_per_commit: int = 1000,
) -> str:
    """Load the catalogue file and the rating files, looking up the first ``cap`` films (None: all).

    Replies are kept in ``reply_store``, so a stopped or repeated load asks only for films that
    have no answer there.  Failed calls are no answers; they are recorded in a folder beside it.
    Returns the committed run folder.
    """
    # Four tables and the requests read the catalogue, so its files are parsed once.
    catalog = scan_movie_catalog(read_catalog_csv(spark, catalog_csv)).checkpoint()
    ratings = scan_rating_files(read_rating_csv(spark, ratings_csv))
    replies = capture_replies(
        spark,
        lookup_requests(catalog, cap),
        reply_store,
        fetch,
        calls_per_second,
        requests_per_commit=requests_per_commit,
        ask_failed_again=True,
        failures=f"{reply_store.rstrip('/')}-failed-calls",
    )
    return full_load(spark, catalog, ratings, replies, root, cap)


# The tables of a fresh start also number ratings, which a load leaves to later steps.
EMPTY_TABLE_TYPES = TABLE_TYPES | {"ratings": {"rating_id": "bigint"} | TABLE_TYPES["ratings"]}


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four tables under ``root`` by empty ones with declared columns, as one unit.

    Returns one row per column: ``table_name, position, column_name, column_type, rows_before,
    rows_after``.  Tables that are missing count no rows before.
    """
    runs = committed_runs(spark, root)
    present = set(tables_in(spark, runs[-1])) if runs else set()
    before = {name: spark.read.parquet(f"{runs[-1]}/{name}").count() if name in present else 0 for name in EMPTY_TABLE_TYPES}
    schemas = {name: ", ".join(f"{c} {kind}" for c, kind in types.items()) for name, types in EMPTY_TABLE_TYPES.items()}
    run = write_table_set(spark, {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}, root)
    rows = []
    for name in EMPTY_TABLE_TYPES:
        empty = spark.read.parquet(f"{run}/{name}")
        after = empty.count()
        rows += [(name, i, column, kind, before[name], after) for i, (column, kind) in enumerate(empty.dtypes, 1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, column_type string, rows_before bigint, rows_after bigint"
    )


def loaded_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four tables of the newest committed load under ``root``."""
    return {name: read_current(spark, root, name) for name in TABLE_TYPES}
