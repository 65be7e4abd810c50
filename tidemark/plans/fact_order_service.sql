-- Order fact with latest payment and shipment and the dimension versions at order time.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
cu AS (
  SELECT coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) AS user_id, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, partition, "offset", json_extract_string(t, '$.op') AS op,
         json_extract_string(t, '$.after.email') AS email, json_extract_string(t, '$.after.country') AS country, CAST(NULL AS VARCHAR) AS segment,
         CAST(NULL AS DECIMAL(12,2)) AS lifetime_value
  FROM ok WHERE topic = 'cdc.shop.users'
  UNION ALL
  SELECT coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')), CAST(json_extract_string(t, '$.ts_ms') AS BIGINT), partition, "offset", json_extract_string(t, '$.op'), NULL, NULL, json_extract_string(t, '$.after.segment'),
         TRY_CAST(json_extract_string(t, '$.after.lifetime_value') AS DECIMAL(12,2))
  FROM ok WHERE topic = 'cdc.shop.customer_segments'
), cm AS (
  SELECT user_id, ts_ms,
         arg_max(email, (partition, "offset")) FILTER (WHERE email IS NOT NULL) AS email,
         arg_max(country, (partition, "offset")) FILTER (WHERE country IS NOT NULL) AS country,
         arg_max(segment, (partition, "offset")) FILTER (WHERE segment IS NOT NULL) AS segment,
         arg_max(lifetime_value, (partition, "offset")) FILTER (WHERE lifetime_value IS NOT NULL) AS lifetime_value,
         arg_max(op, (partition, "offset")) = 'd' AS del
  FROM cu WHERE user_id IS NOT NULL GROUP BY user_id, ts_ms
), cf AS (
  SELECT user_id, ts_ms, del,
         last_value(email IGNORE NULLS) OVER wf AS email, last_value(country IGNORE NULLS) OVER wf AS country,
         last_value(segment IGNORE NULLS) OVER wf AS segment, last_value(lifetime_value IGNORE NULLS) OVER wf AS lifetime_value
  FROM cm WINDOW wf AS (PARTITION BY user_id ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cmk AS (
  SELECT *, (NOT del) AND (row_number() OVER w = 1 OR coalesce(lag(del) OVER w, false)
         OR email IS DISTINCT FROM lag(email) OVER w OR country IS DISTINCT FROM lag(country) OVER w
         OR segment IS DISTINCT FROM lag(segment) OVER w OR lifetime_value IS DISTINCT FROM lag(lifetime_value) OVER w) AS opens
  FROM cf WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms)
), ck AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS next_ms FROM cmk WHERE opens OR del
), cust0 AS (
  SELECT user_id, email, country, segment, lifetime_value, make_timestamp(ts_ms * 1000) AS valid_from,
         coalesce(make_timestamp(next_ms * 1000), TIMESTAMP '2999-12-31 23:59:59') AS valid_to, next_ms IS NULL AS is_current
  FROM ck WHERE opens
), cust AS (SELECT ('0x' || substr(md5(user_id || '~' || CAST(epoch_ms(valid_from) AS VARCHAR)), 1, 15))::BIGINT AS customer_sk, * FROM cust0),
pch AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) AS product_id, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, json_extract_string(t, '$.op') = 'd' AS del,
           json_extract_string(t, '$.after.title') AS title, json_extract_string(t, '$.after.category') AS category,
           TRY_CAST(json_extract_string(t, '$.after.price_usd') AS DECIMAL(10,2)) AS price_usd,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')), CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) ORDER BY partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.products' AND coalesce(json_extract_string(t, '$.after.product_id'), json_extract_string(t, '$.before.product_id')) IS NOT NULL) WHERE rn = 1
), pmk AS (
  SELECT *, (NOT del) AND (row_number() OVER w = 1 OR coalesce(lag(del) OVER w, false)
         OR title IS DISTINCT FROM lag(title) OVER w OR category IS DISTINCT FROM lag(category) OVER w
         OR price_usd IS DISTINCT FROM lag(price_usd) OVER w) AS opens
  FROM pch WINDOW w AS (PARTITION BY product_id ORDER BY ts_ms)
), pk AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY product_id ORDER BY ts_ms) AS next_ms FROM pmk WHERE opens OR del
), prod0 AS (
  SELECT product_id, title, category, price_usd, make_timestamp(ts_ms * 1000) AS valid_from,
         coalesce(make_timestamp(next_ms * 1000), TIMESTAMP '2999-12-31 23:59:59') AS valid_to
  FROM pk WHERE opens
), prod AS (SELECT ('0x' || substr(md5(product_id || '~' || CAST(epoch_ms(valid_from) AS VARCHAR)), 1, 15))::BIGINT AS product_sk, * FROM prod0),
o AS (
  SELECT * FROM (
    SELECT json_extract_string(t, '$.order_id') AS order_id, json_extract_string(t, '$.user_id') AS user_id, json_extract_string(t, '$.product_id') AS product_id, TRY_CAST(json_extract_string(t, '$.amount') AS DECIMAL(10,2)) AS amount, json_extract_string(t, '$.currency') AS currency, TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY json_extract_string(t, '$.order_id') ORDER BY TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) DESC NULLS LAST, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'orders.v1' AND json_extract_string(t, '$.order_id') IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT * FROM (
    SELECT json_extract_string(t, '$.order_id') AS order_id, json_extract_string(t, '$.payment_id') AS payment_id, json_extract_string(t, '$.method') AS payment_method, json_extract_string(t, '$.status') AS payment_status, TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY json_extract_string(t, '$.order_id') ORDER BY TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) DESC NULLS LAST, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'payments.v1' AND json_extract_string(t, '$.order_id') IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT * FROM (
    SELECT json_extract_string(t, '$.order_id') AS order_id, json_extract_string(t, '$.shipment_id') AS shipment_id, json_extract_string(t, '$.carrier') AS carrier, TRY_CAST(json_extract_string(t, '$.eta_days') AS INTEGER) AS eta_days, TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY json_extract_string(t, '$.order_id') ORDER BY TRY_CAST(json_extract_string(t, '$.ts') AS TIMESTAMPTZ) DESC NULLS LAST, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'shipments.v1' AND json_extract_string(t, '$.order_id') IS NOT NULL) WHERE rn = 1)
SELECT o.order_id, o.user_id, o.product_id, o.amount, o.currency, o.ts AS order_ts,
       p.payment_id, p.payment_method, p.payment_status, p.ts AS payment_ts,
       s.shipment_id, s.carrier, s.eta_days, s.ts AS shipment_ts,
       c.valid_from AS customer_valid_from, pr.valid_from AS product_valid_from, c.customer_sk, pr.product_sk,
       CAST(strftime(CAST(o.ts AS DATE), '%Y%m%d') AS INTEGER) AS date_sk
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN s ON o.order_id = s.order_id
LEFT JOIN cust c ON o.user_id = c.user_id AND c.valid_from <= CAST(o.ts AS TIMESTAMP) AND CAST(o.ts AS TIMESTAMP) < c.valid_to
LEFT JOIN prod pr ON o.product_id = pr.product_id AND pr.valid_from <= CAST(o.ts AS TIMESTAMP) AND CAST(o.ts AS TIMESTAMP) < pr.valid_to
