"""Schemas of the platform's records, as Spark types.

Field names keep the platform's spelling (``datetime_occured``), since it is
both the wire name and the table column name.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One message as a topic source (Kafka) delivers it.
ENVELOPE = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", T.IntegerType()), ("offset", T.LongType()),
    ("timestamp", T.TimestampNTZType()), ("timestampType", T.IntegerType()),
)

REVIEW_FIELDS = ["review_id", "user_id", "product_id", "star_rating", "review_headline",
                 "review_body", "datetime_occured"]

# A review event on the wire: every field is text.
REVIEW_EVENT = _struct(*[(f, S) for f in REVIEW_FIELDS])

# The keyed review table.
REVIEW_TABLE = _struct(
    ("review_id", S), ("user_id", S), ("product_id", S), ("star_rating", D),
    ("review_headline", S), ("review_body", S), ("scores", D),
    ("datetime_occured", T.TimestampNTZType()),
)
REVIEW_TABLE_COLUMNS = [f.name for f in REVIEW_TABLE.fields]

# A scored review as it lands under its arrival day.
LANDED_REVIEW = _struct(*[(f, S) for f in REVIEW_FIELDS], ("scores", D),
                        ("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType()))

CHECKOUT_FIELDS = ["checkout_id", "user_id", "product_id", "price", "payment_method", "num_product",
                   "shipping_address", "billing_address", "user_agent", "ip_address",
                   "datetime_occured"]
# Every checkout field read as text; numbers keep their shortest decimal text.
CHECKOUT_EVENT_TEXT = _struct(*[(f, S) for f in CHECKOUT_FIELDS])
# The seven fields the console and the document index show.
CHECKOUT_PARSED_FIELDS = ["checkout_id", "user_id", "product_id", "price", "payment_method",
                          "num_product", "datetime_occured"]

CHECKOUT_TABLE = _struct(
    ("checkout_id", S), ("user_id", S), ("product_id", S), ("price", D), ("payment_method", S),
    ("num_product", T.IntegerType()), ("shipping_address", S), ("billing_address", S),
    ("user_agent", S), ("ip_address", S), ("datetime_occured", T.TimestampNTZType()),
)

CLICK_FIELDS = ["click_id", "user_id", "product_id", "product_title", "price", "url",
                "user_agent", "ip_address", "datetime_occured"]
CLICK_EVENT_TEXT = _struct(*[(f, S) for f in CLICK_FIELDS])

# Tick CSV fields in the writer's order (price, volume, change, ratio, bid, ask, ..., time).
TICK_FIELDS = ["symbol", "price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp", "time"]
TICK_NUMERIC = ["price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp"]

# Raw review export, 15 columns in file order.
EXPORT = _struct(
    ("marketplace", S), ("customer_id", T.LongType()), ("review_id", S), ("product_id", S),
    ("product_parent", T.LongType()), ("product_title", S), ("product_category", S),
    ("star_rating", D), ("helpful_votes", D), ("total_votes", D), ("vine", S),
    ("verified_purchase", S), ("review_headline", S), ("review_body", S),
    ("review_date", T.DateType()),
)
EXPORT_COLUMNS = [f.name for f in EXPORT.fields]

PRODUCT = _struct(("product_id", T.LongType()), ("product_title", S), ("product_category", S),
                  ("price", D))
REVIEW_POOL = _struct(("product_category", S), ("star_rating", D), ("review_headline", S),
                      ("review_body", S))

BAR_FIELDS = ["symbol", "trading_date", "high", "low", "open", "close", "volume"]
BAR_TABLE = _struct(("symbol", S), ("trading_date", T.DateType()), ("high", D), ("low", D),
                    ("open", D), ("close", D), ("volume", T.LongType()))

# Quote API responses: {"ticker": ..., "data": [...]}.
BAR_RECORD = _struct(("open", D), ("high", D), ("low", D), ("close", D), ("volume", T.LongType()),
                     ("tradingDate", S))
TICK_RECORD = _struct(("p", D), ("v", D), ("cp", D), ("rcp", D), ("ba", D), ("sa", D), ("hl", D),
                      ("pcp", D), ("t", S))
