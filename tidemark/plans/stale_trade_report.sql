-- Per symbol and hour of trade time: cleaned first deliveries, those that arrived more
-- than 300 s away from their trade time, and the largest gap in whole ms (arrival
-- time truncated to the millisecond).
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, price IS NULL, symbol NULLS FIRST,
         trade_time NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, side NULLS FIRST) AS rn FROM trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT upper(trim(symbol)) AS symbol,
         CASE WHEN trade_time < 1000000000000 THEN trade_time * 1000 ELSE trade_time END AS trade_time, ingest_ts
  FROM first WHERE price IS NOT NULL AND price > 0
)
SELECT symbol, trade_time - (trade_time % 3600000) AS hour, count(*) AS trades,
       count(*) FILTER (WHERE abs((epoch_us(ingest_ts) // 1000) - trade_time) > 300000) AS stale_trades,
       max(abs((epoch_us(ingest_ts) // 1000) - trade_time)) AS max_gap_ms
FROM t GROUP BY symbol, trade_time - (trade_time % 3600000)
