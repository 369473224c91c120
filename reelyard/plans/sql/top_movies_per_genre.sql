SELECT genre_name, CAST(rank AS INTEGER) AS rank, movie_id, average_rating, rating_count FROM (
  SELECT p.genre_name, p.movie_id, s.s / s.n AS average_rating, s.n AS rating_count,
         row_number() OVER (PARTITION BY p.genre_name ORDER BY s.s / s.n DESC, s.n DESC, p.movie_id ASC) AS rank
  FROM pairs p JOIN film_stats s ON p.movie_id = s.movie_id
  WHERE s.n >= 1
) WHERE rank <= 10
