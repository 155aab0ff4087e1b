-- Every change of a product's JSON-number price amount, in (partition, offset) order.
WITH m AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM product_records
), f AS (
    SELECT "partition", "offset", "timestamp",
        CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
             WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS product_id,
        CASE WHEN json_type(t, '$.price') = 'OBJECT' AND json_type(t, '$.price.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN json_extract(t, '$.price.amount')::DOUBLE END AS amount,
        CASE WHEN json_type(t, '$.price') <> 'OBJECT' THEN NULL
             WHEN json_type(t, '$.price.currency') = 'VARCHAR' THEN json_extract_string(t, '$.price.currency')
             WHEN json_type(t, '$.price.currency') <> 'NULL' THEN json_extract(t, '$.price.currency')::VARCHAR END AS currency
    FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), p AS (
    SELECT *, lag(amount) OVER (PARTITION BY product_id ORDER BY "partition", "offset") AS old_amount
    FROM f WHERE product_id IS NOT NULL AND amount IS NOT NULL
)
SELECT product_id, "partition", "offset", "timestamp", old_amount, amount AS new_amount, currency
FROM p WHERE old_amount IS NOT NULL AND amount <> old_amount
