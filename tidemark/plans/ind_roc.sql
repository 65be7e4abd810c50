-- over: gold_daily_summary
-- Rate of change in percent against the close 12 bars earlier, 0 when that close is 0.
WITH s AS (
  SELECT symbol, trade_date, close,
         lag(close, 12) OVER (PARTITION BY symbol ORDER BY trade_date) AS b FROM gold_daily_summary
)
SELECT symbol, trade_date, CASE WHEN b = 0 THEN 0.0 ELSE round((close - b) / b * 100, 2) END AS value
FROM s WHERE b IS NOT NULL
