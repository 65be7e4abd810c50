-- over: log_parse_access
-- Request count, duration sum and cumulative latency buckets per method, path and status.
SELECT method, path, status, count(*) AS requests, sum(response_time) AS duration_sum,
       [count(*) FILTER (WHERE response_time <= 0.01), count(*) FILTER (WHERE response_time <= 0.05),
        count(*) FILTER (WHERE response_time <= 0.1), count(*) FILTER (WHERE response_time <= 0.25),
        count(*) FILTER (WHERE response_time <= 0.5), count(*) FILTER (WHERE response_time <= 1.0),
        count(*) FILTER (WHERE response_time <= 2.0), count(*) FILTER (WHERE response_time <= 5.0),
        count(*)] AS buckets
FROM log_parse_access WHERE path NOT IN ('/health', '/metrics')
GROUP BY method, path, status
