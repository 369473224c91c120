SELECT line_no, movie_id, raw_title AS title FROM titled WHERE raw_title IS NOT NULL AND NOT has_year
