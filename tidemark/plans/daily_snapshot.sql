-- over: bars_clean_backfill
-- Daily snapshot at 2024-12-31 03:00 UTC (10:00 local, market open): previous close, today's values,
-- change and price limits from the two latest daily bars of the last 10 days.
WITH d AS (
  SELECT symbol, time, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn
  FROM bars_clean_backfill
  WHERE resolution = '1D' AND time <= 1735614000000 AND time > 1735614000000 - 10 * 86400000
), two AS (
  SELECT l.symbol, l.time, l.open, l.high, l.low, l.close, l.volume, p.close AS p_close,
         CAST(make_timestamp((l.time + 7 * 3600000) * 1000) AS DATE) = DATE '2024-12-31' AS is_today
  FROM d l JOIN d p ON l.symbol = p.symbol AND l.rn = 1 AND p.rn = 2
), s AS (
  SELECT symbol,
         CASE WHEN is_today THEN 'today' ELSE 'open_no_bar' END AS state,
         CASE WHEN is_today THEN p_close ELSE close END AS prev_close,
         CASE WHEN is_today THEN open ELSE 0.0 END AS today_open,
         CASE WHEN is_today THEN high ELSE close END AS today_high,
         CASE WHEN is_today THEN low ELSE close END AS today_low,
         close AS today_close,
         CASE WHEN is_today THEN volume ELSE 0 END AS today_volume
  FROM two
)
SELECT symbol, state, prev_close, today_open, today_high, today_low, today_close, today_volume,
       CASE WHEN prev_close <= 0 THEN 0.0 ELSE round((today_close - prev_close) / prev_close * 100, 4) END AS change_pct,
       round(prev_close * 1.07, 2) AS ceiling_price, round(prev_close * 0.93, 2) AS floor_price
FROM s
