-- Byte-counter rates: at every 15 s tick t, the deduplicated samples in
-- (t - 60 s, t], consecutive increases summed (a drop is a reset adding the
-- new value; NaN compares as IEEE does) over the seconds from first to last.
WITH d AS (
    SELECT metric, job, instance,
           list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
           ts, max(value) AS value
    FROM metric_samples
    WHERE metric IN ('kafka_server_BrokerTopicStats_BytesInPerSec', 'kafka_server_BrokerTopicStats_BytesOutPerSec')
    GROUP BY ALL
), t AS (
    SELECT d.*, unnest(generate_series(ceil(epoch_us(ts) / 15000000.0)::BIGINT,
                                       ceil(epoch_us(ts) / 15000000.0)::BIGINT + 3)) AS tick
    FROM d
), w AS (
    SELECT metric, job, instance, labels, tick, list(value ORDER BY ts) AS v,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM t GROUP BY ALL
)
SELECT metric, job, instance, labels, to_timestamp(tick * 15) AS tick,
       list_sum(list_transform(range(1, len(v)), lambda i:
           CASE WHEN NOT isnan(v[i + 1]) AND NOT isnan(v[i]) AND v[i + 1] < v[i] THEN v[i + 1]
                ELSE v[i + 1] - v[i] END))
       / ((epoch_us(last_ts) - epoch_us(first_ts)) / 1e6) AS rate
FROM w WHERE len(v) >= 2
