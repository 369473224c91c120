SELECT DISTINCT title AS t, y, 'movie' AS type FROM capped_lines WHERE raw_title IS NOT NULL
