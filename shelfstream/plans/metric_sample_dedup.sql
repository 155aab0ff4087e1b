-- One sample per series and timestamp, the greatest value kept.
SELECT metric, job, instance,
       list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
       ts, max(value) AS value
FROM metric_samples
GROUP BY ALL
