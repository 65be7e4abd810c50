-- over: gold_daily_summary
-- Cumulative volume-weighted typical price (high + low + close) / 3 per symbol; bars before
-- any volume has traded have no row.
WITH s AS (
  SELECT symbol, trade_date,
         sum((high + low + close) / 3 * coalesce(volume, 0))
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
         sum(CAST(coalesce(volume, 0) AS DOUBLE))
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv
  FROM gold_daily_summary
)
SELECT symbol, trade_date, round(pv / cv, 4) AS value FROM s WHERE cv > 0
