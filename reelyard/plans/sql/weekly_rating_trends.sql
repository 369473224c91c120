SELECT CAST(date_trunc('week', make_timestamp("timestamp" * 1000000)) AS DATE) AS week_start,
       count(*) AS rating_count, count(DISTINCT user_id) AS rater_count, avg(rating) AS average_rating
FROM valid GROUP BY 1
