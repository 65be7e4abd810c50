-- over: log_events
-- Routed log events whose line mentions error, exception, fail or traceback (any case).
SELECT log_id, service, logged_at, line FROM log_events
WHERE regexp_matches(lower(line), 'error|exception|fail|traceback')
ORDER BY logged_at, log_id
