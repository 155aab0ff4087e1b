-- Every message of both topics, copied with key, value and topic unchanged.
SELECT topic, "partition" AS src_partition, "offset" AS src_offset, key, value FROM product_records
UNION ALL
SELECT topic, "partition" AS src_partition, "offset" AS src_offset, key, value FROM request_records
