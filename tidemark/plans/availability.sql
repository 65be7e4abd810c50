-- Availability per (job, instance): mean of the 'up' samples, sample count and samples at 0.
SELECT list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'job')[1].value AS job, list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'instance')[1].value AS instance,
       avg(value) AS availability, count(*) AS samples, count(*) FILTER (WHERE value = 0) AS down_samples
FROM metric_samples WHERE metric = 'up' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
GROUP BY 1, 2
