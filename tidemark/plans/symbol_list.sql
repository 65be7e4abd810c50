-- Symbol universe with instrument type and sorted baskets.
SELECT symbol,
       CASE WHEN starts_with(symbol, 'VN30F') THEN 'derivative'
            WHEN symbol IN ('VNINDEX', 'VN30', 'HNX', 'HNXLCAP', 'HNXSMCAP', 'HNXFIN', 'HNX30', 'UPCOM', 'VNXALL') THEN 'index'
            ELSE 'stock' END AS type,
       market_id, sector, list_sort(coalesce(CAST(baskets AS VARCHAR[]), [])) AS baskets
FROM (SELECT upper(trim(symbol)) AS symbol, market_id, sector, CAST(baskets AS JSON) AS baskets,
             row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY sent_at DESC, market_id DESC, sector DESC) AS rn
      FROM securities WHERE symbol IS NOT NULL AND trim(symbol) <> '') WHERE rn = 1
