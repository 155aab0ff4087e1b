-- Every message of the products topic, as stored.
SELECT key, value, topic, "partition", "offset", "timestamp" FROM product_records
