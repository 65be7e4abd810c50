-- Access lines of the API containers parsed into fields; the query string becomes a map with
-- 'param_' keys where a repeated key keeps its last value; status class by hundreds.
WITH a AS (
  SELECT log_id, logged_at, line,
         '^(\S+) - "([A-Z]+) ([^ ?"]+)(\?[^ "]*)? HTTP/([^"]+)" (\d{3}) ([0-9.]+)$' AS re
  FROM service_logs WHERE contains(container, 'market-api')
), m AS (
  SELECT log_id, logged_at, regexp_extract(line, re, 1) AS client_ip, regexp_extract(line, re, 2) AS method,
         regexp_extract(line, re, 3) AS path, regexp_replace(regexp_extract(line, re, 4), '^\?', '') AS query,
         regexp_extract(line, re, 5) AS http_version, CAST(regexp_extract(line, re, 6) AS INTEGER) AS status,
         TRY_CAST(regexp_extract(line, re, 7) AS DOUBLE) AS response_time
  FROM a WHERE regexp_matches(line, re)
), parts AS (
  SELECT log_id, u.part, u.pos FROM m,
         unnest(string_split(query, '&')) WITH ORDINALITY AS u(part, pos)
  WHERE query <> '' AND u.part <> ''
), kv AS (
  SELECT log_id, pos, 'param_' || split_part(part, '=', 1) AS k,
         CASE WHEN strpos(part, '=') > 0 THEN substr(part, strpos(part, '=') + 1) END AS v
  FROM parts
), last AS (
  SELECT log_id, map_from_entries(list({'k': k, 'v': v} ORDER BY pos)) AS params FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id, k ORDER BY pos DESC) AS rn FROM kv) WHERE rn = 1
  GROUP BY log_id
)
SELECT m.log_id, client_ip, method, path, coalesce(last.params, MAP {}) AS params, http_version, status,
       CASE WHEN status >= 500 THEN '5xx_server_error' WHEN status >= 400 THEN '4xx_client_error'
            WHEN status >= 300 THEN '3xx_redirect' WHEN status >= 200 THEN '2xx_success' END AS status_class,
       response_time, logged_at
FROM m LEFT JOIN last ON m.log_id = last.log_id
