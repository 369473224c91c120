, line_sets AS (SELECT DISTINCT line_no, genre_name FROM tokens WHERE genre_name IS NOT NULL)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS line_count
FROM line_sets a JOIN line_sets b ON a.line_no = b.line_no AND a.genre_name < b.genre_name
GROUP BY 1, 2
