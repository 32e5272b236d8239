"""Declared schemas of the feeds and stores. Readers always get one of these, never inference."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Behaviour events as delivered in delimited files (epoch seconds in ts).
BEHAVIOR_FILE = _schema(
    ("event_seq", LongType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", LongType()),
    ("behavior", StringType()),
    ("ts", LongType()),
)

# Messages in Kafka's reader layout.
TOPIC_MESSAGE = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Theme-page clicks; every column is text as in the file except the click count.
THEME_CLICK = _schema(
    ("user_id", StringType()),
    ("theme_id", StringType()),
    ("item_id", StringType()),
    ("leaf_cate_id", StringType()),
    ("cate_level1_id", StringType()),
    ("clk_cnt", IntegerType()),
    ("reach_time", StringType()),
)

PURCHASE = _schema(
    ("user_id", StringType()),
    ("item_id", StringType()),
    ("paytime", StringType()),
)

# Behaviour labels with history, as the SQL database holds them.
BEHAVIOR_DIM = _schema(
    ("id", IntegerType()),
    ("c_name", StringType()),
    ("e_name", StringType()),
    ("update_time", TimestampType()),
)

KV_STORE = _schema(("key", StringType()), ("value", StringType()))

WIDE_FAMILY = _schema(("col1", StringType()), ("col2", LongType()))
WIDE_ROWS = _schema(("rowkey", StringType()), ("f1", WIDE_FAMILY))

SEEN_ROWKEYS = _schema(
    ("rowkey", StringType()),
    ("first_seen", TimestampType()),
    ("run_id", LongType()),
)

# The landed click table: the click columns plus zero-padded partition strings.
LANDED_CLICK = StructType(
    THEME_CLICK.fields
    + [StructField(c, StringType(), True) for c in ("dt", "hr", "mi")]
)

# Columns of the shop.orders table carried in change envelopes, in order.
ORDER_COLUMNS = ["id", "user_id", "status", "amount", "remark", "update_time"]

# The largest epoch second Spark and the sinks accept: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECOND = 253402300799

