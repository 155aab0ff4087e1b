-- Per category of the current product state: products, known stock,
-- out-of-stock and over-reserved products, and the out-of-stock share.
WITH cur AS (
    SELECT product_id,
           arg_max_null(CASE WHEN json_type(t, '$.category') = 'VARCHAR' THEN json_extract_string(t, '$.category')
                             WHEN json_type(t, '$.category') <> 'NULL' THEN json_extract(t, '$.category')::VARCHAR END,
                        ("partition", "offset")) AS category,
           arg_max_null(CASE WHEN json_type(t, '$.stock') = 'OBJECT' THEN {
               'available': CASE WHEN json_type(t, '$.stock.available') IN ('BIGINT', 'UBIGINT')
                                  AND json_extract(t, '$.stock.available')::HUGEINT BETWEEN -2147483648 AND 2147483647
                                 THEN json_extract(t, '$.stock.available')::INTEGER END,
               'reserved': CASE WHEN json_type(t, '$.stock.reserved') IN ('BIGINT', 'UBIGINT')
                                 AND json_extract(t, '$.stock.reserved')::HUGEINT BETWEEN -2147483648 AND 2147483647
                                THEN json_extract(t, '$.stock.reserved')::INTEGER END} END,
                        ("partition", "offset")) AS stock
    FROM (
        SELECT "partition", "offset", t,
               CASE WHEN json_type(t, '$.product_id') = 'VARCHAR' THEN json_extract_string(t, '$.product_id')
                    WHEN json_type(t, '$.product_id') <> 'NULL' THEN json_extract(t, '$.product_id')::VARCHAR END AS product_id
        FROM (SELECT "partition", "offset", try(decode(value)) AS t FROM product_records)
        WHERE json_valid(t) AND json_type(t) = 'OBJECT'
    )
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT category, count(*)::BIGINT AS products, count(stock.available)::BIGINT AS with_stock,
       count(*) FILTER (WHERE stock.available = 0)::BIGINT AS out_of_stock,
       count(*) FILTER (WHERE stock.reserved > stock.available)::BIGINT AS over_reserved,
       CASE WHEN count(stock.available) > 0
            THEN count(*) FILTER (WHERE stock.available = 0) / count(stock.available) END AS out_of_stock_share
FROM cur GROUP BY category
