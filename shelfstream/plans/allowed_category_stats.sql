-- Category statistics over the product messages that are not banned.
WITH msg AS (
    SELECT try(decode(value)) AS t FROM product_records
), obj AS (
    SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS t FROM msg
), keyed AS (
    SELECT t, CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
                   WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS pid
    FROM obj
)
SELECT
    CASE WHEN json_type(t, '$.category') IN ('NULL') THEN NULL
         WHEN json_type(t, '$.category') = 'VARCHAR' THEN json_extract_string(t, '$.category')
         ELSE json_extract(t, '$.category')::VARCHAR END AS category,
    count(*)::BIGINT AS product_count,
    avg(CASE WHEN json_type(t, '$.price.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN json_extract(t, '$.price.amount')::DOUBLE END) AS avg_price,
    sum(CASE WHEN json_type(t, '$.stock.available') IN ('BIGINT', 'UBIGINT')
              AND json_extract(t, '$.stock.available')::HUGEINT BETWEEN -2147483648 AND 2147483647
             THEN json_extract(t, '$.stock.available')::BIGINT END)::BIGINT AS total_available,
    current_timestamp AS "timestamp"
FROM keyed
WHERE pid IS NULL OR pid NOT IN (SELECT product_id FROM banned_products WHERE product_id IS NOT NULL)
GROUP BY 1
