-- over: bars_clean_backfill
-- The 500 newest one-minute candles of QXV, in ascending time.
SELECT time, open, high, low, close, volume FROM (
  SELECT * FROM bars_clean_backfill WHERE symbol = 'QXV' AND resolution = '1' ORDER BY time DESC LIMIT 500)
ORDER BY time
