SELECT line_no, movie_id, position, genre_name FROM tokens
