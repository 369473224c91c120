, triples AS (
  SELECT DISTINCT t.movie_id, t.release_year, k.genre_name
  FROM titled t JOIN tokens k ON t.line_no = k.line_no
  WHERE t.movie_id IS NOT NULL AND t.release_year IS NOT NULL AND k.genre_name IS NOT NULL
)
SELECT t.release_year, t.genre_name, count(*) AS rating_count, avg(v.rating) AS average_rating
FROM triples t JOIN valid v ON t.movie_id = v.movie_id
GROUP BY t.release_year, t.genre_name
