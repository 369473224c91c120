SELECT title, count(DISTINCT release_year) AS year_count,
       list_sort(list(DISTINCT release_year) FILTER (WHERE release_year IS NOT NULL)) AS years,
       count(DISTINCT movie_id) AS movie_count
FROM titled WHERE title IS NOT NULL
GROUP BY title HAVING count(DISTINCT release_year) >= 2
