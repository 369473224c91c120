SELECT line_no, movie_id FROM tokens WHERE genre_name IS NULL
