-- One-minute OHLCV candles from de-duplicated, cleaned trades.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, price IS NULL, symbol NULLS FIRST,
         trade_time NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, side NULLS FIRST) AS rn FROM trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol,
         CASE WHEN trade_time < 1000000000000 THEN trade_time * 1000 ELSE trade_time END AS trade_time, price, quantity
  FROM first WHERE price IS NOT NULL AND price > 0
)
SELECT symbol, trade_time - (trade_time % 60000) AS time,
       arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id)) AS close, sum(quantity) AS volume, count(*) AS trades
FROM t GROUP BY symbol, trade_time - (trade_time % 60000)
