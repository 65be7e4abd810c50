-- Type-2 customer versions from the user and segment feeds merged per instant.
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
), cust AS (SELECT ('0x' || substr(md5(user_id || '~' || CAST(epoch_ms(valid_from) AS VARCHAR)), 1, 15))::BIGINT AS customer_sk, * FROM cust0)
SELECT customer_sk, user_id, email, country, segment, lifetime_value, valid_from, valid_to, is_current FROM cust
