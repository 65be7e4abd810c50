-- Distinct messages per topic and UTC day.
SELECT topic AS event_source, CAST(msg_ts AS DATE) AS event_date, count(*) AS events
FROM (SELECT DISTINCT topic, partition, "offset", msg_ts FROM retail_messages) GROUP BY 1, 2
