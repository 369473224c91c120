, rt AS (SELECT user_id, movie_id, rating, "timestamp" FROM scanned)
SELECT 'movies_id_unique' AS check_name,
       (SELECT count(*) FROM (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'genres_name_unique', (SELECT count(*) FROM (SELECT genre_name FROM genres_t GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'bridge_key_unique', (SELECT count(*) FROM (SELECT movie_id, genre_id FROM bridge GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'genres_name_not_null', (SELECT count(*) FROM genres_t WHERE genre_name IS NULL)
UNION ALL SELECT 'ratings_movie_exists', (SELECT count(*) FROM rt WHERE movie_id IS NOT NULL
                                          AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'bridge_movie_exists', (SELECT count(*) FROM bridge WHERE movie_id IS NOT NULL
                                         AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'bridge_genre_exists', (SELECT count(*) FROM bridge WHERE genre_id IS NOT NULL
                                         AND genre_id NOT IN (SELECT genre_id FROM genres_t))
