"""Declared schemas of the raw inputs.

Dates in the raw exports are text, exactly as delivered, so that cleaning can
decide what a bad date means; money and quantities are exact decimals.
"""

from pyspark.sql import types as T

RAW_DECIMAL = T.DecimalType(18, 6)

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("country", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", RAW_DECIMAL),
    T.StructField("cost", RAW_DECIMAL),
])

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("shipping_date", T.StringType()),
])

RAW_ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", RAW_DECIMAL),
    T.StructField("unit_price", RAW_DECIMAL),
])

ORDER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("shipping_date", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

ORDER_LINE_FEED = T.StructType([*RAW_ORDER_ITEMS.fields, T.StructField("received_at", T.TimestampType())])

CHURN_LABELS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("churned", T.BooleanType()),
])

MEMBER_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("purchase_date", T.DateType()),
])

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
}

ALL_TABLES = {**RAW_TABLES, "order_updates": ORDER_UPDATES, "churn_labels": CHURN_LABELS,
              "member_purchases": MEMBER_PURCHASES}

# Key column of each raw input; keys are not promised unique.
RAW_KEYS = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
}
