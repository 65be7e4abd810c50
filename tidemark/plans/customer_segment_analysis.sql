-- Current customers per segment: count, average and maximum lifetime value.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
seg AS (
  SELECT * FROM (
    SELECT coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) AS user_id, json_extract_string(t, '$.op') AS op, CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) AS ts_ms, json_extract_string(t, '$.after.segment') AS segment, json_extract_string(t, '$.after.lifetime_value') AS lifetime_value,
           row_number() OVER (PARTITION BY coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) ORDER BY CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) DESC, partition DESC, "offset" DESC) AS rn
    FROM ok WHERE topic = 'cdc.shop.customer_segments' AND coalesce(json_extract_string(t, '$.after.user_id'), json_extract_string(t, '$.before.user_id')) IS NOT NULL) WHERE rn = 1),
cur AS (SELECT user_id, segment, TRY_CAST(lifetime_value AS DOUBLE) AS lifetime_value FROM seg WHERE op IS NULL OR op <> 'd')
SELECT segment, count(*) AS customers, avg(lifetime_value) AS avg_lifetime_value, max(lifetime_value) AS max_lifetime_value
FROM cur GROUP BY segment
