-- over: gold_daily_summary
-- Ichimoku lines: midpoints of the 9, 26 and 52-bar ranges and the close 26 bars ahead.
WITH s AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         (max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
          + min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) / 2 AS m9,
         (max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)
          + min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)) / 2 AS m26,
         (max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
          + min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) / 2 AS m52,
         lead(close, 26) OVER (PARTITION BY symbol ORDER BY trade_date) AS ahead
  FROM gold_daily_summary
), l AS (
  SELECT symbol, trade_date,
         CASE WHEN i >= 8 THEN round(m9, 4) END AS tenkan,
         CASE WHEN i >= 25 THEN round(m26, 4) END AS kijun,
         CASE WHEN i >= 25 THEN round((m9 + m26) / 2, 4) END AS senkou_a,
         CASE WHEN i >= 51 THEN round(m52, 4) END AS senkou_b,
         round(ahead, 4) AS chikou
  FROM s
)
SELECT * FROM l
WHERE tenkan IS NOT NULL OR kijun IS NOT NULL OR senkou_a IS NOT NULL OR senkou_b IS NOT NULL OR chikou IS NOT NULL
