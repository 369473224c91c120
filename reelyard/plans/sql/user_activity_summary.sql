SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS average_rating,
       make_timestamp(min("timestamp") * 1000000) AS first_rated_at,
       make_timestamp(max("timestamp") * 1000000) AS last_rated_at
FROM valid GROUP BY user_id
