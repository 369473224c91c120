WITH
-- Catalogue lines with null words as nulls.
catalog AS (
  SELECT line_no, movieId AS movie_id,
         CASE WHEN title IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
                             '-nan', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
              THEN NULL ELSE title END AS title,
         CASE WHEN genres IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
                              '-nan', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
              THEN NULL ELSE genres END AS genres
  FROM movie_rows
),
-- Title and year: "(YYYY)" at the end or before a last line feed, Unicode white space before it dropped.
year_match AS (
  SELECT *, regexp_matches(title, '^([^\n]*?)[\s\x{0B}\x{85}\pZ]*\(([0-9]{4})\)\n?$') AS has_year FROM catalog
),
titled AS (
  SELECT line_no, movie_id, genres, title AS raw_title, has_year,
         CASE WHEN has_year THEN regexp_extract(title, '^([^\n]*?)[\s\x{0B}\x{85}\pZ]*\(([0-9]{4})\)\n?$', 1)
              ELSE title END AS title,
         CASE WHEN has_year THEN CAST(regexp_extract(title, '^([^\n]*?)[\s\x{0B}\x{85}\pZ]*\(([0-9]{4})\)\n?$', 2) AS INTEGER)
              END AS release_year,
         CASE WHEN has_year THEN regexp_extract(title, '^([^\n]*?)[\s\x{0B}\x{85}\pZ]*\(([0-9]{4})\)\n?$', 2)
              ELSE '' END AS y
  FROM year_match
),
-- One row per genre token; a null list gives one null token.
tokens AS (
  SELECT line_no, movie_id,
         CAST(unnest(generate_series(0, len(string_split(genres, '|')) - 1)) AS INTEGER) AS position,
         unnest(string_split(genres, '|')) AS genre_name
  FROM catalog WHERE genres IS NOT NULL
  UNION ALL
  SELECT line_no, movie_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM catalog WHERE genres IS NULL
),
genre_firsts AS (
  SELECT genre_name, line_no, position,
         row_number() OVER (PARTITION BY genre_name ORDER BY line_no, position) AS rn
  FROM tokens
),
genre_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no, position) - 1 AS BIGINT) AS genre_id, genre_name
  FROM genre_firsts WHERE rn = 1
),
genres_t AS (SELECT genre_id, genre_name FROM genre_dim WHERE genre_name IS NOT NULL),
bridge AS (SELECT t.movie_id, g.genre_id FROM tokens t JOIN genres_t g ON t.genre_name = g.genre_name),
pairs AS (SELECT DISTINCT movie_id, genre_name FROM tokens WHERE movie_id IS NOT NULL AND genre_name IS NOT NULL),
-- Rating lines: NaN as null, every line kept.
scanned AS (
  SELECT userId AS user_id, movieId AS movie_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         "timestamp", src_file, src_line
  FROM rating_rows
),
distinct_lines AS (SELECT DISTINCT ON (src_file, src_line) * FROM scanned),
valid AS (
  SELECT * FROM distinct_lines
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
),
-- Replies: JSON object bodies and their kept members.
replies AS (
  SELECT t, y, http_status, body, fetched_at,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM lookup_replies
),
replies_parsed AS (
  SELECT *,
         CASE WHEN is_object THEN json_extract_string(body, '$.Response') END AS response,
         CASE WHEN is_object THEN json_extract_string(body, '$.imdbID') END AS imdb_id,
         CASE WHEN is_object THEN json_extract_string(body, '$.Director') END AS director,
         CASE WHEN is_object THEN json_extract_string(body, '$.Plot') END AS plot,
         CASE WHEN is_object THEN json_extract_string(body, '$.BoxOffice') END AS box_office_text,
         CASE WHEN is_object THEN json_extract_string(body, '$.Rated') END AS rated
  FROM replies
),
hits AS (
  SELECT * FROM replies_parsed
  WHERE coalesce(http_status < 400 AND is_object AND response = 'True', false)
),
answers AS (
  SELECT t, y, fetched_at, imdb_id, director, plot, box_office_text, rated FROM (
    SELECT *, row_number() OVER (PARTITION BY t, y ORDER BY fetched_at DESC, body ASC) AS rn FROM hits
  ) WHERE rn = 1
),
money AS (
  SELECT DISTINCT box_office_text,
         CASE WHEN regexp_matches(replace(replace(box_office_text, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(replace(replace(box_office_text, '$', ''), ',', '') AS DECIMAL(20, 2)) END AS box_office
  FROM hits WHERE box_office_text IS NOT NULL
),
capped_lines AS (SELECT * FROM titled ORDER BY line_no LIMIT 450),
capped_details AS (
  SELECT c.movie_id, a.imdb_id, a.director, a.plot, a.box_office_text, a.rated
  FROM capped_lines c JOIN answers a ON c.title = a.t AND c.y = a.y
  WHERE c.raw_title IS NOT NULL AND c.movie_id IS NOT NULL
),
movies AS (
  SELECT l.movie_id, d.imdb_id, l.title, l.release_year, d.director, d.plot, m.box_office, d.rated
  FROM titled l LEFT JOIN capped_details d ON l.movie_id = d.movie_id
  LEFT JOIN money m ON d.box_office_text = m.box_office_text
),
full_details AS (
  SELECT c.movie_id, a.imdb_id, a.director, a.plot, a.box_office_text, a.rated
  FROM titled c JOIN answers a ON c.title = a.t AND c.y = a.y
  WHERE c.raw_title IS NOT NULL AND c.movie_id IS NOT NULL
),
movies_full AS (
  SELECT l.movie_id, d.imdb_id, l.title, l.release_year, d.director, d.plot, m.box_office, d.rated
  FROM titled l LEFT JOIN full_details d ON l.movie_id = d.movie_id
  LEFT JOIN money m ON d.box_office_text = m.box_office_text
),
film_stats AS (
  SELECT movie_id, count(*) AS n, sum(rating) AS s FROM valid GROUP BY movie_id
),
-- The rating feed: files in name order; a valid line is late when its time is more
-- than seven days below the greatest valid time of earlier files.
feed_file_max AS (SELECT src_file, max("timestamp") AS file_max FROM valid GROUP BY src_file),
feed_watermarks AS (
  SELECT src_file,
         max(file_max) OVER (ORDER BY src_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 604800 AS watermark
  FROM feed_file_max
),
feed_marked AS (
  SELECT v.*, w.watermark, coalesce(v."timestamp" < w.watermark, false) AS late
  FROM valid v JOIN feed_watermarks w ON v.src_file = w.src_file
),
kept AS (SELECT * FROM feed_marked WHERE NOT late),
-- Current rating per (user, film): latest time, then greater file, then greater line.
current_ratings AS (
  SELECT user_id, movie_id, rating, "timestamp", rating_lines FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY "timestamp" DESC, src_file DESC, src_line DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, movie_id) AS rating_lines
    FROM valid
  ) WHERE rn = 1
)
