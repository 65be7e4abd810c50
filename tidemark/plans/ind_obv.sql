-- over: gold_daily_summary
-- On-balance volume per symbol: running sum of signed volume (null volume as 0), 0 at the first bar.
WITH s AS (
  SELECT symbol, trade_date, close, coalesce(volume, 0) AS vol,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM gold_daily_summary
)
SELECT symbol, trade_date,
       CAST(sum(CASE WHEN prev IS NULL THEN 0 WHEN close > prev THEN vol WHEN close < prev THEN -vol ELSE 0 END)
            OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS value
FROM s
