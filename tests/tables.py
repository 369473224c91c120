"""Small raw tables built by tests, written like the real inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

CATALOG_SCHEMA = "line_no bigint, movieId bigint, title string, genres string"
RATING_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint, src_file string, src_line bigint"
REPLY_SCHEMA = "t string, y string, http_status int, body string, fetched_at timestamp"

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def write_raw(spark: SparkSession, folder: str, catalog=None, ratings=None, replies=None) -> str:
    for name, rows, schema in (
        ("movie_rows", catalog, CATALOG_SCHEMA),
        ("rating_rows", ratings, RATING_SCHEMA),
        ("lookup_replies", replies, REPLY_SCHEMA),
    ):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
