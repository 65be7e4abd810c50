-- Rows fetched at or after the cutoff above each pair's stored high-water mark.
WITH n AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, resolution,
         CASE WHEN time < 1000000000000 THEN time * 1000 ELSE time END AS time,
         CASE WHEN source = 'feed_b' THEN open / 1000.0 ELSE open END AS open,
         CASE WHEN source = 'feed_b' THEN high / 1000.0 ELSE high END AS high,
         CASE WHEN source = 'feed_b' THEN low / 1000.0 ELSE low END AS low,
         CASE WHEN source = 'feed_b' THEN close / 1000.0 ELSE close END AS close,
         volume, source, ingest_ts
  FROM bars WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND time IS NOT NULL AND time > 0
), hwm AS (
  SELECT symbol, resolution, max(time) AS hwm FROM n WHERE ingest_ts < TIMESTAMPTZ '2025-01-02 12:00:00+00'
  GROUP BY symbol, resolution
)
SELECT n.symbol, n.resolution, n.time, open, high, low, close, volume, source, ingest_ts
FROM n LEFT JOIN hwm h ON n.symbol = h.symbol AND n.resolution = h.resolution
WHERE ingest_ts >= TIMESTAMPTZ '2025-01-02 12:00:00+00' AND (h.hwm IS NULL OR n.time > h.hwm)
