-- over: gold_daily_summary
-- Linearly weighted average of the last 20 closes (newest weight 20), from the 20th bar on.
WITH s AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i FROM gold_daily_summary
)
SELECT a.symbol, a.trade_date, round(sum(b.close * (b.i - a.i + 20)) / 210.0, 4) AS value
FROM s a JOIN s b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 19 AND a.i
WHERE a.i >= 19
GROUP BY a.symbol, a.trade_date
