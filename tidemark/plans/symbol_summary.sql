-- over: gold_daily_summary, quote_latest
-- Per listed symbol: last trade price, best bid and ask of the latest quote, reference data of the
-- latest security definition, previous close of the latest gold row, and the change against the
-- reference price (the definition's basic price, else the previous close).
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts, price IS NULL, symbol NULLS FIRST,
         trade_time NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST, side NULLS FIRST) AS rn FROM trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), t AS (
  SELECT trade_id, upper(trim(symbol)) AS symbol,
         CASE WHEN trade_time < 1000000000000 THEN trade_time * 1000 ELSE trade_time END AS trade_time, price
  FROM first WHERE price IS NOT NULL AND price > 0
), tick AS (
  SELECT symbol, arg_max(price, (trade_time, trade_id)) AS last_price FROM t GROUP BY symbol
), book AS (
  SELECT symbol, list_max(list_filter(list_transform(bid, lambda x: x[1]), lambda p: p IS NOT NULL)) AS best_bid,
         list_min(list_filter(list_transform(offer, lambda x: x[1]), lambda p: p IS NOT NULL)) AS best_ask
  FROM quote_latest
), sec AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, basic_price, ceiling_price, floor_price,
           row_number() OVER (PARTITION BY upper(trim(symbol))
             ORDER BY sent_at DESC, basic_price DESC NULLS LAST, ceiling_price DESC NULLS LAST,
                      floor_price DESC NULLS LAST) AS rn
    FROM securities WHERE symbol IS NOT NULL AND trim(symbol) <> '') WHERE rn = 1
), g AS (
  SELECT symbol, arg_max(prev_close, trade_date) AS prev_close FROM gold_daily_summary GROUP BY symbol
), j AS (
  SELECT sec.symbol, last_price, best_bid, best_ask, basic_price, ceiling_price, floor_price, g.prev_close,
         coalesce(basic_price, g.prev_close) AS ref_price
  FROM sec LEFT JOIN tick ON sec.symbol = tick.symbol LEFT JOIN book ON sec.symbol = book.symbol
  LEFT JOIN g ON sec.symbol = g.symbol
)
SELECT symbol, last_price, best_bid, best_ask, basic_price, ceiling_price, floor_price, prev_close, ref_price,
       CASE WHEN ref_price <> 0 THEN last_price - ref_price END AS change,
       CASE WHEN ref_price <> 0 THEN (last_price - ref_price) / ref_price * 100 END AS change_pct
FROM j
