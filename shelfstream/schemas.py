"""Schemas of the shop's messages, tables and results."""

from pyspark.sql import types as T

PRICE = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

STOCK = T.StructType([
    T.StructField("available", T.IntegerType()),
    T.StructField("reserved", T.IntegerType()),
])

IMAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("alt", T.StringType()),
])

# The thirteen product fields the analytics read, in message order.
PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("stock", STOCK),
    T.StructField("sku", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("specifications", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("store_id", T.StringType()),
])

PRODUCT_FIELDS = [f.name for f in PRODUCT.fields]

# A product as the shops export it: the analytic fields plus images and index.
CATALOG_PRODUCT = T.StructType(
    PRODUCT.fields[:9]
    + [T.StructField("images", T.ArrayType(IMAGE))]
    + PRODUCT.fields[9:12]
    + [T.StructField("index", T.StringType())]
    + PRODUCT.fields[12:]
)

CATALOG_FIELDS = [f.name for f in CATALOG_PRODUCT.fields]

# A product on the wire also carries the send time in epoch milliseconds.
WIRE_PRODUCT = T.StructType(
    CATALOG_PRODUCT.fields + [T.StructField("kafka_timestamp", T.LongType())])

# A topic message, as Spark's Kafka source delivers it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_COLUMNS = [f.name for f in RECORD.fields]

REQUEST_DATA = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

# A client request envelope.
REQUEST = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", REQUEST_DATA),
    T.StructField("timestamp", T.StringType()),
])

CATEGORY_STATS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("product_count", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_available", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

METRIC_SAMPLE = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

JMX_READING = T.StructType([
    T.StructField("bean", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

ALERT_RULE = T.StructType([
    T.StructField("alertname", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("hold_seconds", T.IntegerType()),
    T.StructField("severity", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("description", T.StringType()),
])

LABEL_ENTRIES = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))
