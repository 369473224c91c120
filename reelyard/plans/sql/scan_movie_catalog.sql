SELECT line_no, movie_id, title, genres FROM catalog
