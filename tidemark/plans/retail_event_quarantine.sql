-- Order, payment and interaction events with the broken rules listed.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages
), d AS (
  SELECT topic, partition, "offset", msg_ts, try(decode(value[6:])) AS t FROM m
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00'
), ok AS (
  SELECT * FROM d WHERE t IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
e AS (
  SELECT topic, partition, "offset",
    CASE topic WHEN 'orders.v1' THEN json_extract_string(t, '$.order_id') WHEN 'payments.v1' THEN json_extract_string(t, '$.payment_id')
               ELSE json_extract_string(t, '$.interaction_id') END AS event_id,
    CASE topic
      WHEN 'orders.v1' THEN list_filter([CASE WHEN json_extract_string(t, '$.amount') IS NULL THEN 'missing_amount' END,
                                         CASE WHEN json_extract_string(t, '$.product_id') IS NULL THEN 'null_product' END], lambda x: x IS NOT NULL)
      WHEN 'payments.v1' THEN list_filter([CASE WHEN coalesce(json_extract_string(t, '$.status') IN ('PENDING', 'SETTLED', 'FAILED'), false) THEN NULL ELSE 'bad_status' END,
                                           CASE WHEN coalesce(json_extract_string(t, '$.method') IN ('CARD', 'APPLE_PAY', 'PAYPAL'), false) THEN NULL ELSE 'bad_method' END], lambda x: x IS NOT NULL)
      ELSE list_filter([CASE WHEN coalesce(json_extract_string(t, '$.interaction_type') IN ('PAGE_VIEW', 'SEARCH', 'CART_ADD', 'CART_REMOVE', 'WISHLIST_ADD', 'REVIEW', 'SUPPORT_CHAT'), false) THEN NULL ELSE 'bad_type' END], lambda x: x IS NOT NULL)
    END AS reasons
  FROM ok WHERE topic IN ('orders.v1', 'payments.v1', 'customer-interactions.v1'))
SELECT topic, partition, "offset", event_id, len(reasons) > 0 AS quarantined, reasons FROM e
