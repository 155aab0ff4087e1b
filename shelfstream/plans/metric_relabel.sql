-- The broker scrape relabelling of every distinct target.
SELECT target, 'kafka-brokers' AS job, target AS param_target, target AS instance,
       'jmx-exporter:9110' AS address
FROM (SELECT DISTINCT target FROM jmx_readings)
