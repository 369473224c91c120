, requests AS (SELECT DISTINCT title AS t, y FROM titled WHERE raw_title IS NOT NULL),
per_request AS (
  SELECT t, y, count(*) AS reply_count,
         bool_or(coalesce(http_status < 400 AND is_object AND response = 'True', false)) AS any_hit,
         bool_or(coalesce(http_status < 400 AND is_object AND response IS DISTINCT FROM 'True', false)) AS any_miss
  FROM replies_parsed GROUP BY t, y
),
outcomes AS (
  SELECT CASE WHEN p.any_hit THEN 'hit' WHEN p.any_miss THEN 'not_found'
              WHEN p.reply_count > 0 THEN 'error' ELSE 'no_reply' END AS outcome,
         coalesce(p.reply_count, 0) AS reply_count
  FROM requests r LEFT JOIN per_request p ON r.t = p.t AND r.y = p.y
),
labels AS (SELECT * FROM (VALUES ('hit'), ('not_found'), ('error'), ('no_reply')) v(outcome))
SELECT l.outcome, count(o.outcome) AS request_count, CAST(coalesce(sum(o.reply_count), 0) AS BIGINT) AS reply_rows
FROM labels l LEFT JOIN outcomes o ON l.outcome = o.outcome
GROUP BY l.outcome
