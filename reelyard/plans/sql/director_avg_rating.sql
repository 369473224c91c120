, dp AS (SELECT DISTINCT director, movie_id FROM movies_full WHERE director IS NOT NULL AND movie_id IS NOT NULL)
SELECT d.director, count(DISTINCT d.movie_id) AS movie_count, count(v.rating) AS rating_count, avg(v.rating) AS average_rating
FROM dp d LEFT JOIN valid v ON d.movie_id = v.movie_id
GROUP BY d.director
