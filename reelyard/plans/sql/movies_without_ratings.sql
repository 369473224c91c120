SELECT movie_id, count(*) AS line_count FROM catalog
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM scanned WHERE movie_id IS NOT NULL)
GROUP BY movie_id
