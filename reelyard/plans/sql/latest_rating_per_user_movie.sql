SELECT user_id, movie_id, rating, "timestamp", rating_lines FROM current_ratings
