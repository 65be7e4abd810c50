-- Price board of 2024-12-31: reference data of the day's latest security definition, the day's
-- OHLCV from cleaned trades, change against the basic price, and the first three book levels and
-- totals of the day's latest quote. Book levels are written as [price, quantity] pairs.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, price IS NULL, symbol NULLS FIRST,
         trade_time NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, side NULLS FIRST) AS rn FROM trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol,
         CASE WHEN trade_time < 1000000000000 THEN trade_time * 1000 ELSE trade_time END AS trade_time, price, quantity
  FROM first WHERE price IS NOT NULL AND price > 0
), day AS (
  SELECT symbol, arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (trade_time, trade_id)) AS close, sum(quantity) AS volume
  FROM t WHERE CAST(make_timestamp(trade_time * 1000) AS DATE) = DATE '2024-12-31' GROUP BY symbol
), sec AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, basic_price, ceiling_price, floor_price,
           row_number() OVER (PARTITION BY upper(trim(symbol))
             ORDER BY sent_at DESC, basic_price DESC NULLS LAST, ceiling_price DESC NULLS LAST,
                      floor_price DESC NULLS LAST) AS rn
    FROM securities WHERE trade_date = DATE '2024-12-31' AND symbol IS NOT NULL AND trim(symbol) <> '') WHERE rn = 1
), q AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol,
           from_json(bid, '[{"price":"DOUBLE","quantity":"BIGINT"}]') AS bid,
           from_json(offer, '[{"price":"DOUBLE","quantity":"BIGINT"}]') AS offer, total_bid_qty, total_offer_qty,
           row_number() OVER (PARTITION BY upper(trim(symbol))
             ORDER BY ingest_ts DESC, total_bid_qty DESC NULLS LAST, total_offer_qty DESC NULLS LAST) AS rn
    FROM quotes WHERE CAST(ingest_ts AS DATE) = DATE '2024-12-31') WHERE rn = 1
)
SELECT sec.symbol, basic_price, ceiling_price, floor_price, open, high, low, close, coalesce(volume, 0) AS volume,
       CASE WHEN basic_price <> 0 THEN close - basic_price END AS change,
       CASE WHEN basic_price <> 0 THEN (close - basic_price) / basic_price * 100 END AS change_pct,
       list_transform(bid[1:3], lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS bid3,
       list_transform(offer[1:3], lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS offer3,
       total_bid_qty, total_offer_qty
FROM sec LEFT JOIN day ON sec.symbol = day.symbol LEFT JOIN q ON sec.symbol = q.symbol
