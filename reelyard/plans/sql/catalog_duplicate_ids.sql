SELECT movie_id, count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM catalog WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
