SELECT * FROM (
  SELECT src_file, src_line, user_id, movie_id, rating, "timestamp",
         CASE WHEN user_id IS NULL THEN 'missing_user'
              WHEN movie_id IS NULL THEN 'missing_movie'
              WHEN "timestamp" IS NULL THEN 'missing_time'
              WHEN rating IS NULL THEN 'missing_rating'
              WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_out_of_range' END AS reason
  FROM distinct_lines
) WHERE reason IS NOT NULL
