SELECT movie_id, genre_id FROM bridge
