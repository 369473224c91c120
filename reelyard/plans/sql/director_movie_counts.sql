SELECT director, count(DISTINCT movie_id) AS movie_count FROM movies_full WHERE director IS NOT NULL GROUP BY director
