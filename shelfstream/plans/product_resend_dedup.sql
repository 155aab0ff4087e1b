-- One message per group of equal key and value bytes (null equal to null):
-- the one with the least (partition, offset).
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (
    SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") AS r
    FROM product_records
)
WHERE r = 1
