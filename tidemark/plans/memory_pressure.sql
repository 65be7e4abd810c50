-- Memory pressure per instance: samples, share above 0.85, peak and the first time it was reached.
WITH s AS (
  SELECT list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'instance')[1].value AS instance, sample_ts, value
  FROM metric_samples WHERE metric = 'memory_used_ratio' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
)
SELECT instance, count(*) AS samples, count(*) FILTER (WHERE value > 0.85) / count(*) AS high_share,
       max(value) AS peak, arg_min(sample_ts, (-value, sample_ts)) AS peak_at
FROM s GROUP BY instance
