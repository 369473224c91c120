, rp AS (SELECT DISTINCT rated, movie_id FROM movies_full WHERE rated IS NOT NULL AND movie_id IS NOT NULL)
SELECT r.rated, count(DISTINCT r.movie_id) AS movie_count, count(v.rating) AS rating_count, avg(v.rating) AS average_rating
FROM rp r LEFT JOIN valid v ON r.movie_id = v.movie_id
GROUP BY r.rated
