SELECT movie_id, line_no, title, release_year,
       CASE WHEN genres IS NULL THEN NULL ELSE string_split(genres, '|') END AS genres
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
      FROM titled WHERE movie_id IS NOT NULL)
WHERE rn = 1
