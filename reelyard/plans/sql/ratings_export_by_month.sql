SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS rated_month,
       count(*) AS row_count, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM valid GROUP BY 1
