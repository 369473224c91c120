, named AS (
  SELECT line_no, genre_name,
         lower(regexp_replace(genre_name, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS normal_name
  FROM tokens WHERE genre_name IS NOT NULL
)
SELECT normal_name, list_sort(list(DISTINCT genre_name)) AS spellings, count(DISTINCT line_no) AS line_count
FROM named GROUP BY normal_name HAVING count(DISTINCT genre_name) >= 2
