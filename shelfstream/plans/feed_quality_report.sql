-- Messages per topic, partition, UTC hour and decode status.
WITH pm AS (
    SELECT *, try(decode(value)) AS t FROM product_records
), ps AS (
    SELECT topic, "partition", "offset", "timestamp", value, CASE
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
    FROM pm
), rs AS (
    SELECT topic, "partition", "offset", "timestamp", value, CASE
        WHEN value IS NULL THEN 'null'
        WHEN octet_length(value) = 0 THEN 'empty'
        WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'malformed'
        ELSE 'ok' END AS status
    FROM (SELECT *, try(decode(value)) AS t FROM request_records)
), both_topics AS (
    SELECT * FROM ps UNION ALL SELECT * FROM rs
)
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, status, count(*)::BIGINT AS messages FROM both_topics GROUP BY ALL
