-- Samples of up for the broker job, all time, repeats kept.
SELECT metric, job, instance,
       list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
       ts, value
FROM metric_samples
WHERE metric = 'up' AND job = 'kafka-brokers'
