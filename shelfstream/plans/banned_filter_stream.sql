-- Messages written to the filtered topic: those not banned, with their
-- source position.
WITH msg AS (
    SELECT *, try(decode(value)) AS t FROM product_records
), keyed AS (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT'
                    AND json_type(t, '$.product_id') = 'VARCHAR'
                   THEN json_extract_string(t, '$.product_id') END AS pid
    FROM msg
)
SELECT "partition" AS src_partition, "offset" AS src_offset, key, value
FROM keyed
WHERE pid IS NULL OR pid NOT IN (SELECT product_id FROM banned_products WHERE product_id IS NOT NULL)
