-- Bronze envelope rows, one per distinct message.
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages)
SELECT topic AS event_source, msg_ts AS event_time,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || hex(value[2:5]))::BIGINT END AS schema_id,
       CAST(CASE WHEN value IS NOT NULL THEN greatest(octet_length(value) - 5, 0) END AS INTEGER) AS payload_size,
       CASE WHEN value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00' THEN try(decode(value[6:])) END AS json_payload,
       partition, "offset",
       coalesce(value IS NOT NULL AND octet_length(value) >= 5 AND hex(value[1:1]) = '00', false) AS valid
FROM m
