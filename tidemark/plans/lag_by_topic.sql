-- Consumer lag summed over groups per topic and sample time.
SELECT list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'topic')[1].value AS topic, sample_ts, sum(value) AS lag, count(*) AS groups
FROM metric_samples WHERE metric = 'consumer_lag' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
GROUP BY 1, 2
