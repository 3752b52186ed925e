"""Fixed schemas of the raw log and the detail table."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine raw columns in file order; CSV columns bind by this position.
RAW_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Columns the cleaning step adds to the raw ones.
DETAIL_COLUMNS = RAW_COLUMNS + ["event_timestamp", "dt", "price_is_illegal"]

# The event types the shop logs, spelled exactly.
KNOWN_EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]
