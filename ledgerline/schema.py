"""Fixed schemas of the transaction data model.

Schemas are always passed explicitly: the payload is a fixed record type, so
nothing is ever inferred from the data.
"""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

ITEMS = T.ArrayType(ITEM)

# The six payload fields of one transaction, in wire order.
PAYLOAD_FIELDS = ["transactionId", "userId", "amount", "location", "type", "items"]
ITEM_FIELDS = ["itemId", "name", "price", "quantity"]

PAYLOAD = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("items", ITEMS),
    ]
)

# Record envelope of the input topic: key, record time and position.
ENVELOPE_FIELDS = ["key", "ts", "partition", "offset"]

TRANSACTION = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
    + PAYLOAD.fields
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

# Raw records of a topic, named as Spark's Kafka source names them.
RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

UPLOAD_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

COUNT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("userId", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CHARGEBACK = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("fraud", T.BooleanType()),
    ]
)

# Per-user window count as the window-count topic carries it.
WINDOW_COUNT = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "txn_log": TRANSACTION,
    "txn_wire": RAW_RECORD,
    "upload_files": UPLOAD_FILE,
    "count_changelog": RAW_RECORD,
    "count_requests": COUNT_REQUEST,
    "chargebacks": CHARGEBACK,
}
