-- Product messages that are null or decode cleanly: an object whose price
-- amount is a JSON number and whose stock counts are 32-bit JSON integers.
WITH m AS (
    SELECT *, try(decode(value)) AS t FROM product_records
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
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM s WHERE status IN ('ok', 'null')
