-- Product messages that carry a payload.
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM product_records
WHERE value IS NOT NULL
