-- Type-2 product versions of title, category and price.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
ch AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) AS product_id, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, json_extract_string(t, '$.op') = 'd' AS del, json_extract_string(t, '$.after.title') AS title, json_extract_string(t, '$.after.category') AS category, TRY_CAST(json_extract_string(t, '$.after.price_usd') AS DECIMAL(10,2)) AS price_usd,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')), CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) ORDER BY partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.products' AND coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) IS NOT NULL) WHERE rn = 1
), marked AS (
  SELECT *, (NOT del) AND (row_number() OVER w = 1 OR coalesce(lag(del) OVER w, false) OR title IS DISTINCT FROM lag(title) OVER w OR category IS DISTINCT FROM lag(category) OVER w OR price_usd IS DISTINCT FROM lag(price_usd) OVER w) AS opens
  FROM ch WINDOW w AS (PARTITION BY product_id ORDER BY ts_ms)
), kept AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY product_id ORDER BY ts_ms) AS next_ms FROM marked WHERE opens OR del
)
SELECT ('0x' || substr(md5(product_id || '~' || CAST(ts_ms AS VARCHAR)), 1, 15))::BIGINT AS product_sk, product_id, title, category, price_usd,
       make_timestamp(ts_ms * 1000) AS valid_from,
       coalesce(make_timestamp(next_ms * 1000), TIMESTAMP '2999-12-31 23:59:59') AS valid_to,
       next_ms IS NULL AS is_current
FROM kept WHERE opens
