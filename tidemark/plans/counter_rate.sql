-- Per request-counter series and 5-minute window: increase (a drop is a reset, counted from 0)
-- and per-second rate. Labels are sorted by name and written as [name, value] pairs.
WITH s AS (
  SELECT list_sort(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]')) AS lab, sample_ts, value
  FROM metric_samples WHERE metric = 'http_requests_total' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
), d AS (
  SELECT lab, sample_ts, value, lag(value) OVER (PARTITION BY lab ORDER BY sample_ts) AS prev FROM s
)
SELECT list_transform(lab, lambda x: [x.name, x.value]) AS labels,
       make_timestamp((epoch_us(sample_ts) // 300000000) * 300000000) AS window_start,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) / 300 AS rate
FROM d WHERE prev IS NOT NULL
GROUP BY lab, window_start
