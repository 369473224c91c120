, latest AS (
  SELECT * FROM titled WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT l.movie_id, l.title, l.release_year, string_split(l.genres, '|') AS genres, a.director, a.rated, m.box_office,
       coalesce(s.n, 0) AS rating_count, s.s / s.n AS average_rating
FROM latest l LEFT JOIN answers a ON l.title = a.t AND l.y = a.y
LEFT JOIN money m ON a.box_office_text = m.box_office_text
LEFT JOIN film_stats s ON l.movie_id = s.movie_id
