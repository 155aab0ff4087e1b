-- Consecutive deduplicated samples of a series more than 22.5 s apart.
WITH d AS (
    SELECT metric, job, instance,
           list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
           ts, max(value) AS value
    FROM metric_samples GROUP BY ALL
), p AS (
    SELECT *, lag(ts) OVER (PARTITION BY metric, job, instance, labels ORDER BY ts) AS prev_ts FROM d
)
SELECT metric, job, instance, labels, prev_ts AS gap_start, ts AS gap_end,
       (round_even(epoch_us(ts - prev_ts) / 15000000.0, 0) - 1)::BIGINT AS missing_steps
FROM p
WHERE prev_ts IS NOT NULL AND epoch_us(ts - prev_ts) > 22500000
