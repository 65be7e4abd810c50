-- Ten customers with the highest spend.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
o AS (
  SELECT * FROM (
    SELECT json_extract_string(t, '$.order_id') AS order_id, json_extract_string(t, '$.user_id') AS user_id, json_extract_string(t, '$.product_id') AS product_id,
           TRY_CAST(json_extract_string(t, '$.amount') AS DOUBLE) AS amt, TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY json_extract_string(t, '$.order_id') ORDER BY TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) DESC NULLS LAST, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'orders.v1' AND json_extract_string(t, '$.order_id') IS NOT NULL) WHERE rn = 1),
u AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) AS user_id, json_extract_string(t, '$.op') AS op, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, json_extract_string(t, '$.after.email') AS email,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.users' AND coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) IS NOT NULL) WHERE rn = 1),
seg AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) AS user_id, json_extract_string(t, '$.op') AS op, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, json_extract_string(t, '$.after.segment') AS segment,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.customer_segments' AND coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) IS NOT NULL) WHERE rn = 1),
spend AS (SELECT user_id, count(*) AS total_orders, sum(amt) AS total_spent, avg(amt) AS avg_order_value FROM o GROUP BY user_id),
j AS (SELECT u.user_id, seg.segment, total_orders, total_spent, avg_order_value
      FROM u JOIN spend ON u.user_id = spend.user_id LEFT JOIN seg ON u.user_id = seg.user_id
      WHERE u.op IS NULL OR u.op <> 'd')
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, user_id) AS INTEGER) AS rank, * FROM j)
WHERE rank <= 10
