-- over: gold_daily_summary
-- Money flow index over 14 bars; a flow counts as positive when the typical price did not fall.
WITH s AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i, (high + low + close) / 3 AS tp,
         (high + low + close) / 3 * coalesce(volume, 0) AS flow
  FROM gold_daily_summary
), f AS (
  SELECT *, lag(tp) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM s
), w AS (
  SELECT symbol, trade_date, i,
         sum(CASE WHEN tp >= prev THEN flow ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS pos,
         sum(CASE WHEN tp < prev THEN flow ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS neg
  FROM f
)
SELECT symbol, trade_date, CASE WHEN neg = 0 THEN 100.0 ELSE round(100 - 100 / (1 + pos / neg), 2) END AS value
FROM w WHERE i >= 14
