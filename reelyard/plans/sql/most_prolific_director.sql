SELECT director, count(movie_id) AS movie_count FROM movies WHERE director IS NOT NULL
GROUP BY director ORDER BY movie_count DESC, director ASC LIMIT 1
