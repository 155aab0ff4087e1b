-- Allowed, clean product documents whose name shares a word with 'часы'.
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
SELECT src_partition, src_offset, product_id, t AS value FROM allowed WHERE list_has_any(terms, ['часы'])
