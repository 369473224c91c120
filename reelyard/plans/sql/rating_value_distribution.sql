SELECT rating, count(*) AS line_count, coalesce(rating BETWEEN 0.5 AND 5.0, false) AS in_range
FROM scanned GROUP BY rating
