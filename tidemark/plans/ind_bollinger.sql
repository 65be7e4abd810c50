-- over: gold_daily_summary
-- Bollinger bands: 20-bar mean of closes plus/minus twice the population standard deviation.
WITH s AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
         stddev_pop(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM gold_daily_summary
)
SELECT symbol, trade_date, round(m + 2 * sd, 4) AS upper, round(m, 4) AS middle, round(m - 2 * sd, 4) AS lower
FROM s WHERE i >= 19
