SELECT movie_id, imdb_id, title, release_year, director, plot, box_office, rated FROM movies_full
