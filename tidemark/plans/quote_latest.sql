-- Latest order-book snapshot per cleaned symbol: latest ingest, then larger bid and offer totals.
-- Book levels are written as [price, quantity] pairs.
SELECT symbol, market_id, board_id,
       list_transform(from_json(bid, '[{"price":"DOUBLE","quantity":"BIGINT"}]'),
                      lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS bid,
       list_transform(from_json(offer, '[{"price":"DOUBLE","quantity":"BIGINT"}]'),
                      lambda x: [x.price, CAST(x.quantity AS DOUBLE)]) AS offer,
       total_bid_qty, total_offer_qty, source, ingest_ts
FROM (
  SELECT * REPLACE (upper(trim(symbol)) AS symbol),
         row_number() OVER (PARTITION BY upper(trim(symbol))
           ORDER BY ingest_ts DESC, total_bid_qty DESC NULLS LAST, total_offer_qty DESC NULLS LAST) AS rn
  FROM quotes) q
WHERE rn = 1
