SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST,
                                      rating NULLS FIRST) AS BIGINT) AS rating_id,
       user_id, movie_id, rating, "timestamp"
FROM scanned
