SELECT user_id, movie_id, rating, "timestamp", src_file, src_line FROM distinct_lines
