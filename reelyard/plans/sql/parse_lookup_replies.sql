SELECT t, y, fetched_at, imdb_id, director, plot, box_office_text, rated FROM answers
