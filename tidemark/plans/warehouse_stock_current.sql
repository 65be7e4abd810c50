-- Current quantity per warehouse and product.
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
    SELECT coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) AS warehouse_id, coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) AS product_id, json_extract_string(t, '$.op') AS op, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms,
           TRY_CAST(json_extract_string(t, '$.after.qty') AS BIGINT) AS qty, TRY_CAST(json_extract_string(t, '$.after.reserved_qty') AS BIGINT) AS reserved_qty,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')), coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.warehouse_inventory' AND coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) IS NOT NULL AND coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) IS NOT NULL)
  WHERE rn = 1)
SELECT warehouse_id, product_id, qty, reserved_qty, make_timestamp(ts_ms * 1000) AS updated_at
FROM c WHERE op IS NULL OR op <> 'd'
