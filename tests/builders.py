"""Small raw tables built inside the tests."""

from decimal import Decimal

from commerce_marts.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS


def D(x):
    return None if x is None else Decimal(str(x))


def customers(spark, rows):
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def products(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], D(r[3]), D(r[4])) for r in rows], RAW_PRODUCTS)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def items(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], D(r[3]), D(r[4])) for r in rows], RAW_ORDER_ITEMS)


def raw(spark, custs=(), prods=(), ords=(), its=()):
    return {"raw_customers": customers(spark, list(custs)), "raw_products": products(spark, list(prods)),
            "raw_orders": orders(spark, list(ords)), "raw_order_items": items(spark, list(its))}
