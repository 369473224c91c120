, ordered AS (
  SELECT movie_id, line_no, title, genres,
         lag(line_no) OVER w AS prev_line,
         lag(title) OVER w AS prev_title,
         lag(genres) OVER w AS prev_genres
  FROM catalog WHERE movie_id IS NOT NULL
  WINDOW w AS (PARTITION BY movie_id ORDER BY line_no)
),
starts AS (
  SELECT * FROM ordered
  WHERE prev_line IS NULL OR title IS DISTINCT FROM prev_title OR genres IS DISTINCT FROM prev_genres
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS INTEGER) AS version,
       title, genres, line_no AS valid_from_line,
       lead(line_no) OVER (PARTITION BY movie_id ORDER BY line_no) AS valid_to_line,
       lead(line_no) OVER (PARTITION BY movie_id ORDER BY line_no) IS NULL AS is_current
FROM starts
