SELECT user_id, movie_id, rating, "timestamp", src_file, src_line FROM scanned
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog WHERE movie_id IS NOT NULL)
