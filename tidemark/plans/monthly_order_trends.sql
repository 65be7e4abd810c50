-- Orders, revenue and average order value per calendar month.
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
    FROM ok WHERE topic = 'orders.v1' AND json_extract_string(t, '$.order_id') IS NOT NULL) WHERE rn = 1)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS order_count,
       sum(amt) AS total_revenue, avg(amt) AS avg_order_value
FROM o GROUP BY 1, 2
