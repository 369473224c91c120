SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating FROM valid GROUP BY movie_id
