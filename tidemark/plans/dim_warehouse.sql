-- Type-2 warehouse versions of per-instant stock totals with the latest metadata.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
st AS (
  SELECT coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) AS warehouse_id, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms,
         TRY_CAST(coalesce(json_extract_string(t, '$.after.qty'), json_extract_string(t, '$.before.qty')) AS BIGINT) AS qty, TRY_CAST(coalesce(json_extract_string(t, '$.after.reserved_qty'), json_extract_string(t, '$.before.reserved_qty')) AS BIGINT) AS reserved_qty
  FROM ok WHERE topic = 'cdc.shop.warehouse_inventory' AND coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) IS NOT NULL
), tot AS (
  SELECT warehouse_id, ts_ms, sum(qty) AS total_qty, sum(reserved_qty) AS total_reserved FROM st GROUP BY 1, 2
), meta AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) AS warehouse_id, coalesce(json_extract_string(t, '$.after.name'), json_extract_string(t, '$.before.name')) AS name, coalesce(json_extract_string(t, '$.after.country'), json_extract_string(t, '$.before.country')) AS country, coalesce(json_extract_string(t, '$.after.region'), json_extract_string(t, '$.before.region')) AS region,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.warehouses' AND coalesce(json_extract_string(t, '$.after.warehouse_id'), json_extract_string(t, '$.before.warehouse_id')) IS NOT NULL) WHERE rn = 1
), wj AS (
  SELECT t.warehouse_id, m.name, m.country, m.region, t.total_qty, t.total_reserved,
         CASE WHEN t.total_reserved <> 0 THEN CAST(t.total_qty AS DOUBLE) / t.total_reserved END AS inventory_turnover, t.ts_ms
  FROM tot t LEFT JOIN meta m ON t.warehouse_id = m.warehouse_id
), wmk AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR country IS DISTINCT FROM lag(country) OVER w
         OR region IS DISTINCT FROM lag(region) OVER w OR total_qty IS DISTINCT FROM lag(total_qty) OVER w
         OR total_reserved IS DISTINCT FROM lag(total_reserved) OVER w
         OR inventory_turnover IS DISTINCT FROM lag(inventory_turnover) OVER w AS opens
  FROM wj WINDOW w AS (PARTITION BY warehouse_id ORDER BY ts_ms)
), wk AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY warehouse_id ORDER BY ts_ms) AS next_ms FROM wmk WHERE opens
), wh0 AS (
  SELECT warehouse_id, name, country, region, total_qty, total_reserved, inventory_turnover,
         make_timestamp(ts_ms * 1000) AS valid_from,
         coalesce(make_timestamp(next_ms * 1000), TIMESTAMP '2999-12-31 23:59:59') AS valid_to, next_ms IS NULL AS is_current
  FROM wk
), wh AS (SELECT ('0x' || substr(md5(warehouse_id || '~' || CAST(epoch_ms(valid_from) AS VARCHAR)), 1, 15))::BIGINT AS warehouse_sk, * FROM wh0)
SELECT * FROM wh
