SELECT v.user_id, p.genre_name, count(*) AS rating_count, avg(v.rating) AS average_rating
FROM valid v JOIN pairs p ON v.movie_id = p.movie_id
GROUP BY v.user_id, p.genre_name
