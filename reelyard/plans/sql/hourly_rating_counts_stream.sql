SELECT make_timestamp(CAST(floor("timestamp" / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor("timestamp" / 3600) * 3600 AS BIGINT) + 3600) * 1000000) AS window_end,
       count(*) AS rating_count, avg(rating) AS average_rating
FROM kept GROUP BY 1, 2
