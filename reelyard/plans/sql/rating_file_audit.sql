, marked AS (
  SELECT *, (user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
             AND coalesce(rating BETWEEN 0.5 AND 5.0, false)) AS ok,
         epoch(CAST(strptime(regexp_extract(src_file, 'ratings_([0-9]{8})', 1), '%Y%m%d') AS DATE) - INTERVAL 7 DAY) AS cutoff
  FROM distinct_lines
),
copies AS (SELECT src_file, count(*) AS row_count FROM scanned GROUP BY src_file)
SELECT m.src_file, c.row_count, count(*) AS line_count,
       count(*) FILTER (WHERE NOT ok) AS invalid_lines,
       count(*) FILTER (WHERE ok AND "timestamp" < cutoff) AS stale_lines,
       make_timestamp(CAST(min("timestamp") FILTER (WHERE ok) AS BIGINT) * 1000000) AS min_rated_at,
       make_timestamp(CAST(max("timestamp") FILTER (WHERE ok) AS BIGINT) * 1000000) AS max_rated_at
FROM marked m JOIN copies c ON m.src_file = c.src_file
GROUP BY m.src_file, c.row_count
