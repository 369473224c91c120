SELECT movie_id, genre_id, count(*) AS link_count FROM bridge GROUP BY movie_id, genre_id HAVING count(*) > 1
