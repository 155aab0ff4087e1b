-- Search queries with a token, none of which is in any allowed document's name.
WITH m AS (
    SELECT "partition", "offset", value, try(decode(value)) AS t FROM product_records
), s AS (
    SELECT *, CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'unusable'
        WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'unusable'
        WHEN json_type(t, '$.price') = 'OBJECT'
             AND json_type(t, '$.price.amount') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'bad_field'
        WHEN json_type(t, '$.stock') = 'OBJECT' AND (
                json_type(t, '$.stock.available') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
             OR (json_type(t, '$.stock.available') IN ('BIGINT', 'UBIGINT')
                 AND json_extract(t, '$.stock.available')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647)
             OR json_type(t, '$.stock.reserved') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
             OR (json_type(t, '$.stock.reserved') IN ('BIGINT', 'UBIGINT')
                 AND json_extract(t, '$.stock.reserved')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647)) THEN 'bad_field'
        ELSE 'ok' END AS status
    FROM m
), docs AS (
    SELECT "partition" AS src_partition, "offset" AS src_offset, t,
           CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
                WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS product_id,
           CASE WHEN json_type(t, '$.name') = 'VARCHAR' THEN json_extract_string(t, '$.name')
                WHEN json_type(t, '$.name') <> 'NULL' THEN json_extract(t, '$.name')::VARCHAR END AS name
    FROM s WHERE status = 'ok'
), allowed AS (
    SELECT *, list_transform(regexp_extract_all(coalesce(name, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS terms
    FROM docs
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM banned_products WHERE product_id IS NOT NULL)
)
, msg AS (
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
, vocab AS (SELECT DISTINCT unnest(terms) AS term FROM allowed),
q AS (
    SELECT norm_query AS query, count(*)::BIGINT AS searches, count(DISTINCT user_id)::BIGINT AS users,
           list_distinct(list_transform(regexp_extract_all(coalesce(norm_query, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS qt
    FROM p WHERE type = 'search' GROUP BY norm_query
)
SELECT query, searches, users FROM q
WHERE len(qt) > 0 AND NOT EXISTS (SELECT 1 FROM vocab WHERE list_contains(qt, vocab.term))
