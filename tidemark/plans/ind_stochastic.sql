-- over: gold_daily_summary
-- Stochastic oscillator: %K over 14 bars (50 when the range is empty), %D = mean of the last 3 rounded %K.
WITH s AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hh,
         min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ll
  FROM gold_daily_summary
), k AS (
  SELECT symbol, trade_date, i, CASE WHEN hh = ll THEN 50.0 ELSE round((close - ll) / (hh - ll) * 100, 2) END AS k
  FROM s WHERE i >= 13
)
SELECT symbol, trade_date, k,
       CASE WHEN i >= 15 THEN round(avg(k) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 4) END AS d
FROM k
