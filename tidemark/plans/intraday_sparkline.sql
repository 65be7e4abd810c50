-- over: bars_clean_backfill
-- One-minute closes of 2024-12-31 (UTC) per symbol, min-max normalised, with position and volume share.
WITH d AS (
  SELECT symbol, time, close, coalesce(volume, 0) AS vol FROM bars_clean_backfill
  WHERE resolution = '1' AND CAST(make_timestamp(time * 1000) AS DATE) = DATE '2024-12-31'
), s AS (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS n, min(close) OVER (PARTITION BY symbol) AS lo,
         max(close) OVER (PARTITION BY symbol) AS hi, max(vol) OVER (PARTITION BY symbol) AS vmax
  FROM d
)
SELECT symbol, time, CAST(row_number() OVER (PARTITION BY symbol ORDER BY time) - 1 AS INTEGER) AS seq, close,
       (close - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS norm,
       vol / CASE WHEN vmax = 0 THEN 1.0 ELSE CAST(vmax AS DOUBLE) END AS vol_share
FROM s WHERE n >= 2
