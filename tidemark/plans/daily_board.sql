-- over: daily_snapshot
-- Daily board at 2024-12-31 03:00 UTC: the snapshot with reference price and limits from the latest
-- security definition sent by then (limits from that row whenever it exists; reference price from it
-- when not null, else the snapshot's previous close).
WITH sec AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, basic_price, ceiling_price, floor_price,
           row_number() OVER (PARTITION BY upper(trim(symbol))
             ORDER BY sent_at DESC, basic_price DESC NULLS LAST, ceiling_price DESC NULLS LAST,
                      floor_price DESC NULLS LAST) AS rn
    FROM securities WHERE sent_at <= TIMESTAMP '2024-12-31 03:00:00') WHERE rn = 1
), j AS (
  SELECT s.*, sec.symbol IS NOT NULL AS has_row, sec.basic_price AS b, sec.ceiling_price AS c, sec.floor_price AS f
  FROM daily_snapshot s LEFT JOIN sec ON s.symbol = sec.symbol
)
SELECT symbol, coalesce(b, prev_close) AS basic_price,
       CASE WHEN has_row THEN c ELSE ceiling_price END AS ceiling_price,
       CASE WHEN has_row THEN f ELSE floor_price END AS floor_price,
       today_open, today_high, today_low, today_close, today_volume,
       CASE WHEN coalesce(b, prev_close) <= 0 THEN 0.0
            ELSE round((today_close - coalesce(b, prev_close)) / coalesce(b, prev_close) * 100, 4) END AS change_pct,
       CASE WHEN b IS NOT NULL THEN 'secdef' ELSE 'bars' END AS ref_origin
FROM j
