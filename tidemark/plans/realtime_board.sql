-- over: bars_clean_backfill
-- Latest price per listed symbol: the latest cleaned trade, else the latest one-minute bar, else
-- the latest daily bar, with where it came from.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, price IS NULL, symbol NULLS FIRST,
         trade_time NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, side NULLS FIRST) AS rn FROM trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol,
         CASE WHEN trade_time < 1000000000000 THEN trade_time * 1000 ELSE trade_time END AS trade_time, price
  FROM first WHERE price IS NOT NULL AND price > 0
), tick AS (
  SELECT symbol, arg_max(price, (trade_time, trade_id)) AS tp, max(trade_time) AS tt FROM t GROUP BY symbol
), m1 AS (
  SELECT symbol, arg_max(close, time) AS mp, max(time) AS mt FROM bars_clean_backfill WHERE resolution = '1' GROUP BY symbol
), d1 AS (
  SELECT symbol, arg_max(close, time) AS dp, max(time) AS dt FROM bars_clean_backfill WHERE resolution = '1D' GROUP BY symbol
), u AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol FROM securities WHERE symbol IS NOT NULL AND trim(symbol) <> ''
)
SELECT u.symbol, coalesce(tp, mp, dp) AS price,
       make_timestamp(CASE WHEN tp IS NOT NULL THEN tt WHEN mp IS NOT NULL THEN mt ELSE dt END * 1000) AS price_time,
       CASE WHEN tp IS NOT NULL THEN 'tick' WHEN mp IS NOT NULL THEN 'bar_1m' WHEN dp IS NOT NULL THEN 'bar_1d' END
         AS origin
FROM u LEFT JOIN tick ON u.symbol = tick.symbol LEFT JOIN m1 ON u.symbol = m1.symbol LEFT JOIN d1 ON u.symbol = d1.symbol
