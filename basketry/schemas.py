"""Declared schemas of the store's tables. Types are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)

PRODUCTS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("price", MONEY),
        StructField("rrp", MONEY),
        StructField("stock", LongType()),
        StructField("img", StringType()),
        StructField("date_added", TimestampType()),
    ]
)

USERS = StructType(
    [
        StructField("id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("password_digest", StringType()),
        StructField("status", IntegerType()),
        StructField("token", StringType()),
        StructField("photo", StringType()),
    ]
)

SHOP_REQUESTS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("method", StringType()),
        StructField("query", MapType(StringType(), StringType())),
        StructField("form", MapType(StringType(), StringType())),
    ]
)

ACCOUNT_REQUESTS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("op", StringType()),
        StructField("user_id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("password_digest", StringType()),
        StructField("confirm_digest", StringType()),
        StructField("token", StringType()),
        StructField("photo_name", StringType()),
        StructField("photo_size", LongType()),
    ]
)

FEED_ENTRY = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("image", StringType()),
        StructField("price", MONEY),
        StructField("category", StringType()),
    ]
)

CATALOG_FEED = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("source", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("products", ArrayType(FEED_ENTRY)),
    ]
)

# A catalog file as the shop ships it: one object wrapping the entry array.
CATALOG_FILE = StructType([StructField("products", ArrayType(FEED_ENTRY))])

CART_EVENTS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("op", StringType()),
        StructField("product_id", LongType()),
        StructField("quantity", LongType()),
    ]
)

CARTS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", LongType()),
    ]
)

SESSION_IDENTITIES = StructType(
    [
        StructField("session_id", LongType()),
        StructField("user_id", LongType()),
        StructField("authenticated", BooleanType()),
        StructField("last_seq", LongType()),
    ]
)

PARTNER_ITEMS = StructType(
    [
        StructField("item_id", LongType()),
        StructField("source", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("price", DecimalType(12, 2)),
    ]
)

TABLES = {
    "products": PRODUCTS,
    "users": USERS,
    "shop_requests": SHOP_REQUESTS,
    "account_requests": ACCOUNT_REQUESTS,
    "catalog_feed": CATALOG_FEED,
    "partner_items": PARTNER_ITEMS,
}

ACCOUNT_OPS = ("signup", "signin", "verify", "forgot", "reset", "profile", "logout")
