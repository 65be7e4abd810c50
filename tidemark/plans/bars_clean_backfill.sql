-- Clean bars: one per (symbol, resolution, time), primary feed preferred per symbol.
WITH norm AS (
  SELECT upper(trim(symbol)) AS symbol, resolution,
         CASE WHEN time < 1000000000000 THEN time * 1000 ELSE time END AS time,
         CASE WHEN source = 'feed_b' THEN open / 1000.0 ELSE open END AS open,
         CASE WHEN source = 'feed_b' THEN high / 1000.0 ELSE high END AS high,
         CASE WHEN source = 'feed_b' THEN low / 1000.0 ELSE low END AS low,
         CASE WHEN source = 'feed_b' THEN close / 1000.0 ELSE close END AS close,
         volume, source, ingest_ts
  FROM bars
  WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND time IS NOT NULL AND time > 0
), pref AS (
  SELECT n.* FROM norm n
  WHERE n.source = 'feed_a'
     OR NOT EXISTS (SELECT 1 FROM norm a WHERE a.source = 'feed_a'
                    AND a.symbol = n.symbol AND a.resolution = n.resolution)
), clean AS (
  SELECT symbol, resolution, time, open, high, low, close, volume, source, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, resolution, time
      ORDER BY ingest_ts DESC, volume DESC NULLS LAST, close DESC) AS rn FROM pref) WHERE rn = 1
)
SELECT * FROM clean
