SELECT p.genre_name, count(*) AS movie_count, coalesce(sum(s.n), 0) AS rating_count,
       sum(s.s) / sum(s.n) AS average_rating
FROM pairs p LEFT JOIN film_stats s ON p.movie_id = s.movie_id
GROUP BY p.genre_name
