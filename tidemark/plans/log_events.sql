-- Routed log events: blank lines and health/metrics probes dropped; service from the container
-- name, level from the first level word (else by keyword), UTC day and daily index name.
WITH k AS (
  SELECT log_id, container, logged_at, line,
         CASE WHEN contains(container, 'market-api') THEN 'market-api'
              WHEN contains(container, 'producer') THEN 'producer'
              WHEN contains(container, 'spark') THEN 'spark'
              WHEN contains(container, 'scheduler') THEN 'scheduler'
              ELSE 'other' END AS service,
         regexp_extract(line, '\b(DEBUG|INFO|WARNING|WARN|ERROR|CRITICAL|FATAL)\b', 1) AS word,
         CAST(logged_at AS DATE) AS day
  FROM service_logs
  WHERE trim(line) <> '' AND NOT contains(line, 'GET /health') AND NOT contains(line, 'GET /metrics')
)
SELECT log_id, container, service,
       CASE WHEN word = 'WARNING' THEN 'WARN'
            WHEN word <> '' THEN word
            WHEN regexp_matches(lower(line), 'error|exception|fatal|traceback') THEN 'ERROR'
            WHEN contains(lower(line), 'warn') THEN 'WARN'
            ELSE 'INFO' END AS level,
       logged_at, day, 'logs-' || service || '-' || strftime(day, '%Y.%m.%d') AS index_name, line
FROM k
