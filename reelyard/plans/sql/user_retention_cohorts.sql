, months AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp("timestamp" * 1000000))::DATE AS month FROM valid
),
started AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM started GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS active_users, any_value(cohort_size) AS cohort_size
FROM started JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
