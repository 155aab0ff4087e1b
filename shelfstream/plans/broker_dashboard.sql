-- The broker dashboard's five panels: broker status and active controller
-- count (latest per series), every under-replicated sample, byte rates.
WITH rates AS (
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
), d AS (
    SELECT metric, job, instance,
           list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
           ts, max(value) AS value
    FROM metric_samples GROUP BY ALL
), latest AS (
    SELECT metric, job, instance, labels, max(ts) AS ts, arg_max(value, ts) AS value
    FROM d WHERE (metric = 'up' AND job = 'kafka-brokers')
              OR metric = 'kafka_controller_KafkaController_ActiveControllerCount'
    GROUP BY metric, job, instance, labels
)
SELECT CASE WHEN metric = 'up' THEN 'broker_status' ELSE 'active_controller' END AS panel,
       metric, job, instance, labels, ts, value FROM latest
UNION ALL
SELECT 'under_replicated', metric, job, instance, labels, ts, value FROM d
WHERE metric = 'kafka_server_ReplicaManager_UnderReplicatedPartitions'
UNION ALL
SELECT CASE WHEN metric = 'kafka_server_BrokerTopicStats_BytesInPerSec' THEN 'bytes_in' ELSE 'bytes_out' END,
       metric, job, instance, labels, tick, rate FROM rates
