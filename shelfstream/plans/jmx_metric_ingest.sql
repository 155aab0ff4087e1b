-- Named broker samples, one per (metric, instance, ts), the greatest value kept.
WITH named AS (
    SELECT *, CASE
        WHEN regexp_full_match(bean, 'kafka.<name=(\w+)><>(Count|Value|Mean|OneMinuteRate|FiveMinuteRate|FifteenMinuteRate|Percentile\d*|StdDev|Min|Max)')
            THEN regexp_replace(bean, '^kafka.<name=(\w+)><>(Count|Value|Mean|OneMinuteRate|FiveMinuteRate|FifteenMinuteRate|Percentile\d*|StdDev|Min|Max)$', 'kafka_\1_\2')
        WHEN regexp_full_match(bean, 'kafka.server<type=(\w+), name=(\w+)><>Value')
            THEN regexp_replace(bean, '^kafka.server<type=(\w+), name=(\w+)><>Value$', 'kafka_server_\1_\2')
        WHEN regexp_full_match(bean, 'kafka.server<type=(\w+), name=(\w+), (\w+)=(\w+)><>Value')
            THEN regexp_replace(bean, '^kafka.server<type=(\w+), name=(\w+), (\w+)=(\w+)><>Value$', 'kafka_server_\1_\2_\3_\4')
        WHEN regexp_full_match(bean, 'kafka.controller<type=(\w+), name=(\w+)><>Value')
            THEN regexp_replace(bean, '^kafka.controller<type=(\w+), name=(\w+)><>Value$', 'kafka_controller_\1_\2')
    END AS metric
    FROM jmx_readings
)
SELECT metric, 'kafka-brokers' AS job, target AS instance, ts, max(value) AS value
FROM named WHERE metric IS NOT NULL GROUP BY metric, target, ts
