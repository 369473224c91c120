SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, count(DISTINCT user_id) AS rater_count,
       movie_id IN (SELECT movie_id FROM catalog WHERE movie_id IS NOT NULL) AS in_catalog
FROM valid GROUP BY movie_id
