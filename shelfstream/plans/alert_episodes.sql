-- Fired alert episodes: maximal runs of consecutive breaching 15 s ticks of
-- a rule and series (the value at a tick is the latest deduplicated sample
-- in its window), firing once the hold has passed and resolving at the first
-- tick after the run unless the run reaches the table's last tick.
WITH d AS (
    SELECT metric, job, instance,
           list_sort(list_transform(map_entries(labels), lambda e: {'key': e.key, 'value': e.value})) AS labels,
           ts, max(value) AS value
    FROM metric_samples GROUP BY ALL
), tk AS (
    SELECT metric, job, instance, labels, ceil(epoch_us(ts) / 15000000.0)::BIGINT AS tick,
           arg_max(value, ts) AS value
    FROM d GROUP BY ALL
), bounds AS (
    SELECT max(ceil(epoch_us(ts) / 15000000.0)::BIGINT) AS last_tick FROM metric_samples
), hits AS (
    SELECT r.alertname, r.severity, r.hold_seconds, tk.*
    FROM tk JOIN alert_rules r ON tk.metric = r.metric AND (r.job IS NULL OR tk.job = r.job)
    WHERE NOT isnan(tk.value)
      AND ((r.op = '==' AND tk.value = r.threshold) OR (r.op = '>' AND tk.value > r.threshold))
), isl AS (
    SELECT *, tick - row_number() OVER (PARTITION BY alertname, metric, job, instance, labels ORDER BY tick) AS grp
    FROM hits
), runs AS (
    SELECT alertname, severity, metric, job, instance, labels, grp,
           min(tick) AS s, max(tick) AS e, min(tick) + ceil(any_value(hold_seconds) / 15.0)::BIGINT AS f
    FROM isl GROUP BY alertname, severity, metric, job, instance, labels, grp
)
SELECT runs.alertname, runs.severity, runs.metric, runs.job, runs.instance, runs.labels,
       to_timestamp(s * 15) AS started_at, to_timestamp(f * 15) AS fired_at,
       CASE WHEN e < (SELECT last_tick FROM bounds) THEN to_timestamp((e + 1) * 15) END AS resolved_at,
       isl.value AS fire_value
FROM runs JOIN isl ON isl.alertname = runs.alertname AND isl.metric = runs.metric AND isl.job = runs.job
    AND isl.instance = runs.instance AND isl.labels = runs.labels AND isl.tick = runs.f
WHERE e >= f
