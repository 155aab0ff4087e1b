-- Decoded product messages (status and product_id) with the run's time.
WITH m AS (
    SELECT "partition", "offset", value, try(decode(value)) AS t FROM product_records
), s AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN octet_length(value) = 0 THEN 'empty'
        WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'malformed'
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
), ok AS (
    SELECT "partition", "offset", status,
           CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
                WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS product_id
    FROM s WHERE status IN ('ok', 'bad_field')
)
SELECT "partition", "offset", status, product_id, current_timestamp AS "timestamp" FROM ok
UNION ALL
SELECT "partition", "offset", status, NULL, current_timestamp FROM s WHERE status NOT IN ('ok', 'bad_field')
