-- Samples breaching a rule that watches them, tagged with the rule.
SELECT r.alertname, s.metric, s.job, s.instance,
       list_sort(list_transform(map_entries(s.labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
       s.ts, s.value
FROM metric_samples s
JOIN alert_rules r
  ON s.metric = r.metric AND (r.job IS NULL OR s.job = r.job)
WHERE NOT isnan(s.value)
  AND ((r.op = '==' AND s.value = r.threshold) OR (r.op = '>' AND s.value > r.threshold))
