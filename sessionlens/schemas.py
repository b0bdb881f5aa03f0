"""Column names and schemas of the click and purchase logs."""

from pyspark.sql import types as T

SESSION = "session_id"
TS = "ts"
ITEM = "item_id"
SEQ = "line_no"

#: The eight session features in model input order.
SESSION_FEATURES = ("p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11")

CLICK_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category", T.StringType()),
])

BUY_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
])

ITEM_FEATURE_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("f3", T.LongType()),
    T.StructField("f6", T.LongType()),
    T.StructField("f7", T.LongType()),
])

SESSION_FEATURE_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("p1", T.LongType()),
    T.StructField("p2", T.DoubleType()),
    T.StructField("p3", T.LongType()),
    T.StructField("p4", T.LongType()),
    T.StructField("p5", T.DoubleType()),
    T.StructField("p6", T.LongType()),
    T.StructField("p10", T.LongType()),
    T.StructField("p11", T.LongType()),
])

#: Header of the exported item feature CSV, in column order.
ITEM_FEATURE_HEADER = ("Session ID", "Item ID", "Counts", "Sequent Clicks", "Time Difference")
