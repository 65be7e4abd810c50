-- Messages that cannot be decoded, with the first failing reason.
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM retail_messages),
r AS (
  SELECT topic, partition, "offset", msg_ts, CAST(octet_length(value) AS INTEGER) AS value_size,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) < 5 THEN 'short_value'
         WHEN hex(value[1:1]) <> '00' THEN 'bad_magic'
         WHEN try(decode(value[6:])) IS NULL THEN 'bad_json'
         WHEN NOT json_valid(try(decode(value[6:]))) THEN 'bad_json'
         WHEN json_type(try(decode(value[6:]))) <> 'OBJECT' THEN 'bad_json' END AS reason
  FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
