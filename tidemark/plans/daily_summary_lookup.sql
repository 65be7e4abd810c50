-- Gold rows of the latest trade date.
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
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, resolution, time
      ORDER BY ingest_ts DESC, volume DESC NULLS LAST, close DESC) AS rn FROM pref) WHERE rn = 1
), daily AS (
  SELECT * FROM (
    SELECT symbol, CAST(make_timestamp(time * 1000) AS DATE) AS trade_date, open, high, low, close, volume,
           row_number() OVER (PARTITION BY symbol, CAST(make_timestamp(time * 1000) AS DATE)
             ORDER BY ingest_ts DESC, volume DESC NULLS LAST, close DESC) AS rn
    FROM clean WHERE resolution = '1D') WHERE rn = 1
), sec AS (
  SELECT symbol, sector FROM (
    SELECT upper(trim(symbol)) AS symbol, sector,
           row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY sent_at DESC, sector DESC NULLS LAST) AS rn
    FROM securities) WHERE rn = 1
), g AS (
  SELECT d.*, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM daily d
),
gold AS (
SELECT g.symbol, trade_date, open, high, low, close, volume, prev_close,
       CASE WHEN prev_close IS NULL THEN 0.0 ELSE close - prev_close END AS change,
       CASE WHEN prev_close > 0 THEN round((close - prev_close) / prev_close * 100, 2) ELSE 0.0 END AS change_pct,
       coalesce(prev_close, close) AS ref_price,
       round(coalesce(prev_close, close) * 1.07, 2) AS ceiling_price,
       round(coalesce(prev_close, close) * 0.93, 2) AS floor_price,
       coalesce(s.sector, 'other') AS sector
FROM g LEFT JOIN sec s ON g.symbol = s.symbol
)

SELECT * FROM gold WHERE trade_date = (SELECT max(trade_date) FROM gold)
