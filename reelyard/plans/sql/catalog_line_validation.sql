SELECT * FROM (
  SELECT line_no, movie_id, raw_title AS title,
         CASE WHEN movie_id IS NULL THEN 'missing_id'
              WHEN raw_title IS NULL THEN 'missing_title'
              WHEN NOT has_year THEN 'no_year'
              WHEN genres IS NULL THEN 'missing_genres' END AS reason
  FROM titled
) WHERE reason IS NOT NULL
