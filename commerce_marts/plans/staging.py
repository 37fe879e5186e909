"""Staging models: row-for-row cleaning of each raw input.

Nothing is de-duplicated or filtered here; keys pass through untouched so that
the quality checks can still see repeated and missing keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.dates import strict_date, tolerant_date
from commerce_marts.functions.money import MONEY, round_div, round_money

MICROS = 1_000_000


def clean_customers(raw: DataFrame) -> DataFrame:
    """Full name (NULL if either part is), lower-cased email, typed signup date."""
    return raw.select(
        "customer_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.lower("email").alias("email"),
        strict_date(F.col("signup_date")).alias("signup_date"),
        "country",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Adds margin and margin percent, both exact and rounded to 2 places.

    margin_pct uses the unrounded difference and is NULL for a zero price, so
    one free product cannot stop a job.
    """
    price, cost = F.col("price"), F.col("cost")
    diff_micros = (price - cost) * MICROS
    pct_hundredths = round_div(diff_micros * 10000, price * MICROS)
    return raw.select(
        "product_id", "product_name", "category", "price", "cost",
        round_money(price - cost).alias("margin"),
        (pct_hundredths / 100).cast(MONEY).alias("margin_pct"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Strict order date (bad text fails the job), tolerant shipping date.

    A shipping date that is NULL, blank, malformed or impossible becomes NULL.
    It is never checked against the status or the order date.
    """
    return raw.select(
        "order_id", "customer_id",
        strict_date(F.col("order_date")).alias("order_date"),
        "status",
        tolerant_date(F.col("shipping_date")).alias("shipping_date"),
    )


def clean_order_items(raw: DataFrame, *others: str) -> DataFrame:
    """Whole quantity (halves away from zero) and exact line total; columns in ``others`` are carried along."""
    quantity = F.round(F.col("quantity"), 0)
    return raw.select(
        "order_item_id", "order_id", "product_id",
        quantity.cast("bigint").alias("quantity"),
        "unit_price",
        round_money(quantity * F.col("unit_price")).alias("line_total"),
        *others,
    )


# Reference SQL (DuckDB) for three of the staging models, over the raw tables.
# Each is a standalone SELECT; later models reuse them as common table expressions.

def duck_round_div(a: str, b: str) -> str:
    """DuckDB text of an integer quotient rounded half away from zero."""
    return (f"(case when ({b}) = 0 then null else sign({a}) * sign({b}) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) end)")


STG_PRODUCTS_SQL = f"""
select product_id, product_name, category, price, cost,
       cast(round(price - cost, 2) as decimal(20,2)) as margin,
       cast({duck_round_div("cast((price - cost) * 1000000 as hugeint) * 10000",
                            "cast(price * 1000000 as hugeint)")} / 100 as decimal(20,2)) as margin_pct
from raw_products
"""

STG_ORDERS_SQL = r"""
select order_id, customer_id,
       cast(order_date as date) as order_date,
       status,
       case when regexp_full_match(shipping_date, '\d{4}-\d{2}-\d{2}')
            then try_cast(shipping_date as date) end as shipping_date
from raw_orders
"""

STG_ORDER_ITEMS_SQL = """
select order_item_id, order_id, product_id,
       cast(round(quantity, 0) as bigint) as quantity,
       unit_price,
       cast(round(round(quantity, 0) * unit_price, 2) as decimal(20,2)) as line_total
from raw_order_items
"""
