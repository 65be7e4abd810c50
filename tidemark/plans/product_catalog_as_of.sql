-- Each product's catalog state as of 2024-12-15 00:00 UTC.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
c AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) AS product_id, json_extract_string(t, '$.op') AS op, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms,
           json_extract_string(t, '$.after.title') AS title, json_extract_string(t, '$.after.category') AS category,
           TRY_CAST(json_extract_string(t, '$.after.price_usd') AS DECIMAL(10,2)) AS price_usd,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.products' AND coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) IS NOT NULL
      AND CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) <= 1734220800000)
  WHERE rn = 1)
SELECT product_id, title, category, price_usd, make_timestamp(ts_ms * 1000) AS changed_at
FROM c WHERE op IS NULL OR op <> 'd'
