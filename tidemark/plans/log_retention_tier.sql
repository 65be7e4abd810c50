-- over: log_events
-- Retention tier per daily index at 2025-01-01 12:00 UTC: delete from 7 days old, warm from 2, else hot.
WITH i AS (
  SELECT index_name, min(day) AS day, count(*) AS rows FROM log_events GROUP BY index_name
), a AS (
  SELECT index_name, day, rows, CAST(DATE '2025-01-01' - day AS INTEGER) AS age_days FROM i
)
SELECT index_name, day, rows, age_days,
       CASE WHEN age_days >= 7 THEN 'delete' WHEN age_days >= 2 THEN 'warm' ELSE 'hot' END AS tier
FROM a
