, pairs_i AS (SELECT DISTINCT imdb_id, movie_id FROM movies_full WHERE imdb_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT imdb_id, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM pairs_i GROUP BY imdb_id HAVING count(*) >= 2
