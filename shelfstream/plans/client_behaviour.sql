-- Per user over ok request objects: searches, recommendation requests,
-- distinct non-empty normalised queries, first and last parsed event time.
WITH msg AS (
    SELECT try(decode(value)) AS t FROM request_records
), ok AS (
    SELECT t FROM msg WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), f AS (
    SELECT
        CASE WHEN json_type(t, '$.type') = 'VARCHAR' THEN json_extract_string(t, '$.type')
             WHEN json_type(t, '$.type') <> 'NULL' THEN json_extract(t, '$.type')::VARCHAR END AS type,
        CASE WHEN json_type(t, '$.data') <> 'OBJECT' THEN NULL
             WHEN json_type(t, '$.data.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.data.user_id')
             WHEN json_type(t, '$.data.user_id') <> 'NULL' THEN json_extract(t, '$.data.user_id')::VARCHAR END AS user_id,
        CASE WHEN json_type(t, '$.data') <> 'OBJECT' THEN NULL
             WHEN json_type(t, '$.data.query') = 'VARCHAR' THEN json_extract_string(t, '$.data.query')
             WHEN json_type(t, '$.data.query') <> 'NULL' THEN json_extract(t, '$.data.query')::VARCHAR END AS query,
        CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS raw_ts
    FROM ok
), p AS (
    SELECT *, lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS norm_query,
           CASE WHEN regexp_full_match(raw_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(raw_ts, '(Z|[+-]\d{2}:\d{2})$') THEN raw_ts ELSE raw_ts || 'Z' END AS TIMESTAMPTZ)
           END AS event_ts
    FROM f
)
SELECT user_id,
       count(*) FILTER (WHERE type = 'search')::BIGINT AS searches,
       count(*) FILTER (WHERE type = 'recommendations')::BIGINT AS recommendation_requests,
       count(DISTINCT CASE WHEN type = 'search' AND norm_query <> '' THEN norm_query END)::BIGINT AS distinct_queries,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM p
WHERE user_id IS NOT NULL
GROUP BY user_id
