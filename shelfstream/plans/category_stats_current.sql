-- Per category of the current product state: products, mean amount, stock.
WITH cur AS (
WITH m AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM product_records
), o AS (
    SELECT * FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), f AS (
    SELECT "partition", "offset", "timestamp",
        CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
             WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS product_id,
        CASE WHEN json_type(t, '$.name') = 'VARCHAR' THEN json_extract_string(t, '$.name')
             WHEN json_type(t, '$.name') <> 'NULL' THEN json_extract(t, '$.name')::VARCHAR END AS name,
        CASE WHEN json_type(t, '$.price') = 'OBJECT' THEN {
            'amount': CASE WHEN json_type(t, '$.price.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                           THEN json_extract(t, '$.price.amount')::DOUBLE END,
            'currency': CASE WHEN json_type(t, '$.price.currency') = 'VARCHAR' THEN json_extract_string(t, '$.price.currency')
                             WHEN json_type(t, '$.price.currency') <> 'NULL' THEN json_extract(t, '$.price.currency')::VARCHAR END}
        END AS price,
        CASE WHEN json_type(t, '$.category') = 'VARCHAR' THEN json_extract_string(t, '$.category')
             WHEN json_type(t, '$.category') <> 'NULL' THEN json_extract(t, '$.category')::VARCHAR END AS category,
        CASE WHEN json_type(t, '$.brand') = 'VARCHAR' THEN json_extract_string(t, '$.brand')
             WHEN json_type(t, '$.brand') <> 'NULL' THEN json_extract(t, '$.brand')::VARCHAR END AS brand,
        CASE WHEN json_type(t, '$.stock') = 'OBJECT' THEN {
            'available': CASE WHEN json_type(t, '$.stock.available') IN ('BIGINT', 'UBIGINT')
                               AND json_extract(t, '$.stock.available')::HUGEINT BETWEEN -2147483648 AND 2147483647
                              THEN json_extract(t, '$.stock.available')::INTEGER END,
            'reserved': CASE WHEN json_type(t, '$.stock.reserved') IN ('BIGINT', 'UBIGINT')
                              AND json_extract(t, '$.stock.reserved')::HUGEINT BETWEEN -2147483648 AND 2147483647
                             THEN json_extract(t, '$.stock.reserved')::INTEGER END}
        END AS stock,
        CASE WHEN json_type(t, '$.store_id') = 'VARCHAR' THEN json_extract_string(t, '$.store_id')
             WHEN json_type(t, '$.store_id') <> 'NULL' THEN json_extract(t, '$.store_id')::VARCHAR END AS store_id,
        CASE WHEN json_type(t, '$.updated_at') = 'VARCHAR' THEN json_extract_string(t, '$.updated_at')
             WHEN json_type(t, '$.updated_at') <> 'NULL' THEN json_extract(t, '$.updated_at')::VARCHAR END AS updated_at
    FROM o
)
SELECT product_id,
       arg_max_null(name, ("partition", "offset")) AS name,
       arg_max_null(price, ("partition", "offset")) AS price,
       arg_max_null(category, ("partition", "offset")) AS category,
       arg_max_null(brand, ("partition", "offset")) AS brand,
       arg_max_null(stock, ("partition", "offset")) AS stock,
       arg_max_null(store_id, ("partition", "offset")) AS store_id,
       arg_max_null(updated_at, ("partition", "offset")) AS updated_at,
       max(("partition", "offset"))[1] AS src_partition,
       max(("partition", "offset"))[2] AS src_offset,
       arg_max_null("timestamp", ("partition", "offset")) AS src_timestamp
FROM f
WHERE product_id IS NOT NULL
GROUP BY product_id
)
SELECT category, count(*)::BIGINT AS products, avg(price.amount) AS avg_price,
       sum(stock.available)::BIGINT AS total_available
FROM cur GROUP BY category
