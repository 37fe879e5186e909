from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from commerce_marts.plans.staging import clean_customers, clean_order_items, clean_orders, clean_products
from tests.builders import customers, items, orders, products


def test_full_name_is_null_when_a_part_is_missing(spark):
    df = clean_customers(customers(spark, [(1, "Ada", None, "A@x.test", "2024-01-02", "US"),
                                           (2, "Bo", "Li", None, None, None)]))
    got = {r.customer_id: r for r in df.collect()}
    assert got[1].full_name is None
    assert got[2].full_name == "Bo Li"
    assert got[1].email == "a@x.test"
    assert str(got[1].signup_date) == "2024-01-02"


def test_email_lower_cased_without_trimming(spark):
    df = clean_customers(customers(spark, [(1, "A", "B", " MiXed@Ex.COM ", None, "us"), (2, "Ä", "Ö", "ÄÖ@X.DE", None, None)]))
    emails = sorted(r.email for r in df.collect())
    assert emails == [" mixed@ex.com ", "äö@x.de"]


def test_shipping_dates_that_are_not_dates_become_null(spark):
    raw = orders(spark, [(i, 1, "2021-03-04", "completed", s)
                         for i, s in enumerate([None, "", "   ", "soon", "2021-02-30", "unknown", "2021-03-05"])])
    got = [r.shipping_date for r in clean_orders(raw).orderBy("order_id").collect()]
    assert got[:6] == [None] * 6
    assert str(got[6]) == "2021-03-05"


def test_bad_order_date_fails_the_job(spark):
    raw = orders(spark, [(1, 1, "soon", "completed", None)])
    with pytest.raises(PySparkException):
        clean_orders(raw).collect()


def test_margins_exact_and_zero_price(spark):
    df = clean_products(products(spark, [(1, "a", "x", 8, 10), (2, "b", "x", 0, 1), (3, "c", "x", None, 1),
                                         (4, "d", "x", 3, 1)]))
    got = {r.product_id: (r.margin, r.margin_pct) for r in df.collect()}
    assert got[1] == (Decimal("-2.00"), Decimal("-25.00"))
    assert got[2] == (Decimal("-1.00"), None)
    assert got[3] == (None, None)
    assert got[4] == (Decimal("2.00"), Decimal("66.67"))


def test_quantity_rounds_half_away_and_line_total_exact(spark):
    df = clean_order_items(items(spark, [(1, 1, 1, 1, 0.125), (2, 1, 1, 2.7, 1), (3, 1, 1, 2.5, 1),
                                         (4, 1, 1, -1.5, 1), (5, 1, 1, None, 1), (6, 1, 1, 1, None)]))
    got = {r.order_item_id: (r.quantity, r.line_total) for r in df.collect()}
    assert got[1] == (1, Decimal("0.13"))
    assert got[2] == (3, Decimal("3.00"))
    assert got[3] == (3, Decimal("3.00"))
    assert got[4] == (-2, Decimal("-2.00"))
    assert got[5] == (None, None)
    assert got[6] == (1, None)


def test_bad_order_date_fails_even_without_ansi(spark):
    raw = orders(spark, [(1, 1, "2021-02-30", "completed", None)])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            clean_orders(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
