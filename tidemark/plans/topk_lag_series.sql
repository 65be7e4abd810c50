-- The ten consumer-lag series with the highest latest sample, ties by topic then group.
WITH s AS (
  SELECT labels, sample_ts, value,
         row_number() OVER (PARTITION BY labels ORDER BY sample_ts DESC) AS rn
  FROM metric_samples WHERE metric = 'consumer_lag' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
), l AS (
  SELECT list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'topic')[1].value AS topic, list_filter(from_json(labels, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'group')[1].value AS "group", sample_ts, value FROM s WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, topic, "group") AS INTEGER) AS rank, topic, "group", sample_ts, value
FROM l ORDER BY value DESC, topic, "group" LIMIT 10
