"""Reports on one small shop, against results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from commerce_marts.plans import reports
from commerce_marts.plans.models import Models
from tests import builders as b

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def shop(spark):
    return Models(spark, b.raw(
        spark,
        custs=[(1, "A", "A", "a@x", "2023-01-01", " us"), (2, "B", "B", "b@x", "2023-01-01", "US\t"), (3, "C", "C", "c@x", None, None)],
        prods=[(10, "pen", "Office ", 5, 2), (11, "desk", "office", 100, 60), (12, "ball", None, 10, 12)],
        ords=[(1, 1, "2024-01-05", "completed", None), (2, 2, "2024-01-20", "pending", None), (3, 1, "2024-02-01", "CANCELLED", None),
              (4, 3, "2024-01-07", "cancelled", None), (5, 9, "2024-02-10", None, None), (6, 3, None, "completed", None)],
        its=[(1, 1, 10, 2, 5), (2, 1, 11, 1, 90), (3, 2, 12, 3, 10), (4, 3, 10, 1, 4), (5, 4, 11, 1, 100), (6, 5, 10, 1, 5), (7, 6, 10, 1, 5)]))


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_monthly_revenue(shop):
    assert _rows(reports.monthly_revenue(shop.fct_orders()), "month", "orders", "buyers", "revenue", "profit", "avg_order_value") == [
        (JAN, 2, 2, Decimal("130.00"), Decimal("30.00"), Decimal("65.00")), (FEB, 1, 1, Decimal("4.00"), Decimal("2.00"), Decimal("4.00"))]


def test_revenue_by_country_month(shop):
    found = reports.revenue_by_country_month(shop.fct_orders(), shop.stg_customers())
    assert _rows(found, "country", "month", "orders", "revenue") == [("US", JAN, 2, Decimal("130.00")), ("US", FEB, 1, Decimal("4.00"))]


def test_category_performance(shop):
    assert _rows(reports.category_performance(shop.dim_products()), "category", "products", "units", "revenue") == [
        ("office", 2, 5, Decimal("109.00")), ("unknown", 1, 3, Decimal("30.00"))]


def test_cancellation_rate(shop):
    assert _rows(reports.cancellation_rate_by_month(shop.stg_orders()), "month", "orders", "cancelled", "cancelled_any_form", "cancel_rate") == [
        (JAN, 3, 1, 1, 1 / 3), (FEB, 2, 0, 1, 0.0)]


def test_abc_classes(shop):
    # Revenue: desk 90, ball 30, pen 19 of 139; ahead of them stand 0 %, 65 % and 86 %.
    assert _rows(reports.abc_product_classes(shop.dim_products()), "product_id", "abc_class") == [(10, "B"), (11, "A"), (12, "A")]


def test_below_cost_lines(shop):
    assert _rows(reports.below_cost_lines(shop.stg_order_items(), shop.stg_orders(), shop.stg_products()), "product_id", "lines", "units", "lost_margin") == [
        (12, 1, 3, Decimal("6.00"))]
