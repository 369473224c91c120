SELECT day, CAST(rank AS INTEGER) AS rank, movie_id, rating_count FROM (
  SELECT day, movie_id, rating_count,
         row_number() OVER (PARTITION BY day ORDER BY rating_count DESC, movie_id ASC) AS rank
  FROM (SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, movie_id, count(*) AS rating_count
        FROM kept GROUP BY 1, 2)
) WHERE rank <= 10
