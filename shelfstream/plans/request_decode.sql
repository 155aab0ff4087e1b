-- Every request message: status, text fields (a number as its text), raw and
-- parsed event time, and the query without outer white space, lower-cased.
WITH m AS (
    SELECT "partition", "offset", value, try(decode(value)) AS t FROM request_records
), s AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null'
                   WHEN octet_length(value) = 0 THEN 'empty'
                   WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'malformed'
                   ELSE 'ok' END AS status
    FROM m
), f AS (
    SELECT "partition", "offset", status,
        CASE WHEN json_type(t, '$.type') = 'VARCHAR' THEN json_extract_string(t, '$.type')
             WHEN json_type(t, '$.type') <> 'NULL' THEN json_extract(t, '$.type')::VARCHAR END AS type,
        CASE WHEN json_type(t, '$.data') IS DISTINCT FROM 'OBJECT' THEN NULL
             WHEN json_type(t, '$.data.action') = 'VARCHAR' THEN json_extract_string(t, '$.data.action')
             WHEN json_type(t, '$.data.action') <> 'NULL' THEN json_extract(t, '$.data.action')::VARCHAR END AS action,
        CASE WHEN json_type(t, '$.data') IS DISTINCT FROM 'OBJECT' THEN NULL
             WHEN json_type(t, '$.data.query') = 'VARCHAR' THEN json_extract_string(t, '$.data.query')
             WHEN json_type(t, '$.data.query') <> 'NULL' THEN json_extract(t, '$.data.query')::VARCHAR END AS query,
        CASE WHEN json_type(t, '$.data') IS DISTINCT FROM 'OBJECT' THEN NULL
             WHEN json_type(t, '$.data.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.data.user_id')
             WHEN json_type(t, '$.data.user_id') <> 'NULL' THEN json_extract(t, '$.data.user_id')::VARCHAR END AS user_id,
        CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp')
             WHEN json_type(t, '$.timestamp') <> 'NULL' THEN json_extract(t, '$.timestamp')::VARCHAR END AS raw_ts
    FROM s WHERE status = 'ok'
    UNION ALL
    SELECT "partition", "offset", status, NULL, NULL, NULL, NULL, NULL FROM s WHERE status <> 'ok'
)
SELECT "partition", "offset", status, type, action, query, user_id, raw_ts,
       CASE WHEN regexp_full_match(raw_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(CASE WHEN regexp_matches(raw_ts, '(Z|[+-]\d{2}:\d{2})$') THEN raw_ts ELSE raw_ts || 'Z' END AS TIMESTAMPTZ)
       END AS event_ts,
       lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS norm_query
FROM f
