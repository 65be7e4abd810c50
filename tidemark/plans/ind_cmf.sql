-- over: gold_daily_summary
-- Chaikin money flow over 20 bars: money-flow volume over volume, null volume as 0.
WITH s AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
         CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END
           * CAST(coalesce(volume, 0) AS DOUBLE) AS mv,
         CAST(coalesce(volume, 0) AS DOUBLE) AS vol
  FROM gold_daily_summary
), w AS (
  SELECT symbol, trade_date, i,
         sum(mv) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS smv,
         sum(vol) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sv
  FROM s
)
SELECT symbol, trade_date, CASE WHEN sv = 0 THEN 0.0 ELSE round(smv / sv, 4) END AS value FROM w WHERE i >= 19
