-- Quotes that change the book: each symbol's first quote and every quote whose bid, offer or
-- totals differ from the previous one (null equals null); exact repeated rows count once.
-- Book levels are written as [price, quantity] pairs.
WITH q AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, ingest_ts,
         from_json(bid, '[{"price":"DOUBLE","quantity":"BIGINT"}]') AS bid,
         from_json(offer, '[{"price":"DOUBLE","quantity":"BIGINT"}]') AS offer,
         total_bid_qty, total_offer_qty, market_id, board_id, source
  FROM quotes
), o AS (
  SELECT *, row_number() OVER w AS rn, lag(bid) OVER w AS pb, lag(offer) OVER w AS po,
         lag(total_bid_qty) OVER w AS pbq, lag(total_offer_qty) OVER w AS poq
  FROM q
  WINDOW w AS (PARTITION BY symbol ORDER BY ingest_ts, total_bid_qty NULLS FIRST, total_offer_qty NULLS FIRST)
)
SELECT symbol, ingest_ts,
       list_transform(bid, lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS bid,
       list_transform(offer, lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS offer,
       total_bid_qty, total_offer_qty
FROM o
WHERE rn = 1 OR bid IS DISTINCT FROM pb OR offer IS DISTINCT FROM po
   OR total_bid_qty IS DISTINCT FROM pbq OR total_offer_qty IS DISTINCT FROM poq
