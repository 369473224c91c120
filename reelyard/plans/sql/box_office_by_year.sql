, triples AS (
  SELECT DISTINCT movie_id, release_year, box_office FROM movies_full
  WHERE movie_id IS NOT NULL AND release_year IS NOT NULL AND box_office IS NOT NULL
)
SELECT release_year, count(DISTINCT movie_id) AS movie_count,
       CAST(sum(box_office) AS DECIMAL(30, 2)) AS total_box_office, max(box_office) AS max_box_office
FROM triples GROUP BY release_year
