-- Share of deduplicated up samples equal to 1, per job and instance.
WITH up AS (
    SELECT metric, job, instance, map_entries(labels) AS l, ts, max(value) AS value
    FROM metric_samples WHERE metric = 'up'
    GROUP BY ALL
)
SELECT job, instance, count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE value = 1)::BIGINT AS up_samples,
       count(*) FILTER (WHERE value = 1) / count(*) AS availability
FROM up
GROUP BY job, instance
