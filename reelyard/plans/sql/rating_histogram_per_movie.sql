SELECT movie_id, rating, count(*) AS line_count FROM valid GROUP BY movie_id, rating
