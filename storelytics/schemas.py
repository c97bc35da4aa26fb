"""Spark schemas of the store tables and the request logs."""

from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("price", T.DoubleType(), False),
])

CATEGORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
])

PRODUCT_CATEGORY = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("category_id", T.LongType(), False),
])

STORE_ORDER = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("price", T.DoubleType(), False),
    T.StructField("customer", T.StringType(), False),
    T.StructField("courier", T.StringType(), True),
])

ORDER_LINE = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("quantity", T.IntegerType(), False),
])

ACCOUNT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("credential", T.StringType(), False),
    T.StructField("forename", T.StringType(), False),
    T.StructField("surname", T.StringType(), False),
    T.StructField("role", T.StringType(), False),
])

ESCROW = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_wallet", T.StringType(), False),
    T.StructField("owner_wallet", T.StringType(), False),
    T.StructField("courier_wallet", T.StringType(), True),
    T.StructField("value", T.LongType(), False),
    T.StructField("state", T.StringType(), False),
])

CATALOG_LINES = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("customer", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

ORDER_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("actor", T.StringType(), False),
    T.StructField("roles", T.ArrayType(T.StringType(), True), False),
    T.StructField("wallet", T.StringType(), True),
    T.StructField("wallet_error", T.StringType(), True),
    T.StructField("amount", T.LongType(), True),
])

IDENTITY_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("forename", T.StringType(), True),
    T.StructField("surname", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("password_length", T.IntegerType(), True),
    T.StructField("credential", T.StringType(), True),
])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("actor", T.StringType(), True),
    T.StructField("roles", T.ArrayType(T.StringType(), True), True),
    T.StructField("body", T.StringType(), True),
])

TABLES = {
    "product": PRODUCT,
    "category": CATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "store_order": STORE_ORDER,
    "order_line": ORDER_LINE,
    "account": ACCOUNT,
    "escrow": ESCROW,
    "catalog_lines": CATALOG_LINES,
    "order_requests": ORDER_REQUESTS,
    "order_commands": ORDER_COMMANDS,
    "identity_requests": IDENTITY_REQUESTS,
    "request_log": REQUEST_LOG,
}
