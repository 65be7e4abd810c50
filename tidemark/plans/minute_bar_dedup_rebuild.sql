-- Primary-feed one-minute bars, highest-volume copy per (symbol, time).
WITH b AS (
  SELECT upper(trim(symbol)) AS symbol, CASE WHEN time < 1000000000000 THEN time * 1000 ELSE time END AS time,
         open, high, low, close, volume, ingest_ts
  FROM bars WHERE resolution = '1' AND source = 'feed_a' AND time IS NOT NULL AND time > 0
)
SELECT symbol, time, open, high, low, close, volume, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY volume DESC NULLS LAST, ingest_ts DESC, close DESC) AS rn
  FROM b) WHERE rn = 1
