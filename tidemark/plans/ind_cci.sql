-- over: gold_daily_summary
-- Commodity channel index over 20 bars of typical price; 0 when the mean absolute deviation is 0.
WITH s AS (
  SELECT symbol, trade_date, (high + low + close) / 3 AS tp, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i
  FROM gold_daily_summary
), a AS (
  SELECT symbol, trade_date, tp, i, avg(tp) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m FROM s
), d AS (
  SELECT a.symbol, a.trade_date, a.tp, a.m, avg(abs(b.tp - a.m)) AS mad
  FROM a JOIN s b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 19 AND a.i
  WHERE a.i >= 19
  GROUP BY a.symbol, a.trade_date, a.tp, a.m
)
SELECT symbol, trade_date, CASE WHEN mad = 0 THEN 0.0 ELSE round((tp - m) / (0.015 * mad), 2) END AS value FROM d
