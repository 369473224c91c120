, per_title AS (
  SELECT m.title, count(r.rating) AS rating_count, sum(r.rating) AS rating_sum
  FROM movies m JOIN scanned r ON m.movie_id = r.movie_id
  GROUP BY m.title HAVING count(r.rating) > 0
),
overall AS (SELECT sum(rating_sum) / sum(rating_count) AS c FROM per_title)
SELECT title, rating_count, rating_sum / rating_count AS average_rating,
       (rating_sum + 50.0 * c) / (rating_count + 50.0) AS weighted_rating
FROM per_title, overall
ORDER BY weighted_rating DESC, title ASC NULLS LAST
LIMIT 10
