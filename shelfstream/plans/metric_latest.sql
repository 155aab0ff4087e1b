-- Latest sample (greatest ts, greatest value at that ts) of every broker
-- status and active controller count series, up to the table's last ts.
WITH d AS (
    SELECT metric, job, instance,
           list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
           ts, max(value) AS value
    FROM metric_samples
    WHERE (metric = 'up' AND job = 'kafka-brokers') OR metric = 'kafka_controller_KafkaController_ActiveControllerCount'
    GROUP BY ALL
)
SELECT metric, job, instance, labels, max(ts) AS ts, arg_max(value, ts) AS value
FROM d GROUP BY metric, job, instance, labels
