-- over: gold_daily_summary
-- Williams %R over 14 bars; -50 when the highest high equals the lowest low.
WITH s AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS hh,
         min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ll
  FROM gold_daily_summary
)
SELECT symbol, trade_date, CASE WHEN hh = ll THEN -50.0 ELSE round((hh - close) / (hh - ll) * -100, 2) END AS value
FROM s WHERE i >= 13
