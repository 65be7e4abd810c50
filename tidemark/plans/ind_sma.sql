-- over: gold_daily_summary
-- Simple moving average of the last 20 closes, from the 20th bar of each symbol on.
WITH s AS (
  SELECT symbol, trade_date,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v
  FROM gold_daily_summary
)
SELECT symbol, trade_date, round(v, 4) AS value FROM s WHERE i >= 19
