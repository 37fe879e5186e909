import re
from decimal import Decimal
from commerce_marts.plans.models import Models
from tests.builders import raw


def models(spark, **kw):
    return Models(spark, raw(spark, **kw))


def test_order_without_lines_counts_but_not_in_average(spark):
    m = models(spark, custs=[(1, "A", "B", "a@x", "2024-01-01", "US")],
               prods=[(10, "p", "c", 100, 40)],
               ords=[(1, 1, "2024-02-01", "completed", None), (2, 1, "2024-02-01", "completed", None)],
               its=[(1, 1, 10, 1, 100)])
    dim = m.dim_customers().collect()[0]
    assert dim.total_orders == 2
    assert dim.lifetime_revenue == Decimal("100.00")
    assert dim.avg_order_value == Decimal("100.00")
    clv = m.customer_lifetime_value().collect()[0]
    assert clv.predicted_clv == Decimal("200.00")


def test_unknown_product_adds_revenue_without_cost(spark):
    m = models(spark, prods=[(10, "p", "c", 10, 4)],
               ords=[(1, 1, "2024-02-01", "completed", None), (2, 1, "2024-02-01", "completed", None)],
               its=[(1, 1, 10, 1, 10), (2, 1, 99, 1, 5), (3, 2, 99, 1, 5)])
    got = {r.order_id: r for r in m.fct_orders().collect()}
    assert (got[1].order_total, got[1].order_cost, got[1].order_profit) == (Decimal("15.00"), Decimal("4.00"), Decimal("11.00"))
    assert (got[2].order_total, got[2].order_cost, got[2].order_profit) == (Decimal("5.00"), None, None)
    assert got[1].distinct_products == 2


def test_product_listed_twice_doubles_the_line(spark):
    m = models(spark, prods=[(10, "p", "c", 10, 4), (10, "p", "c", 12, 4)],
               ords=[(1, 1, "2024-02-01", "completed", None)], its=[(1, 1, 10, 1, 10)])
    assert m.fct_orders().collect()[0].order_total == Decimal("20.00")


def test_cancelled_kept_in_fact_with_negative_lag(spark):
    m = models(spark, ords=[(1, 1, "2021-03-04", "cancelled", "2021-03-01")])
    r = m.fct_orders().collect()[0]
    assert r.status == "cancelled" and r.days_to_ship == -3


def test_customer_with_only_cancelled_orders(spark):
    m = models(spark, custs=[(1, "A", "B", "a@x", None, None)],
               ords=[(1, 1, "2024-01-01", "cancelled", None)])
    dim = m.dim_customers().collect()[0]
    assert (dim.total_orders, dim.lifetime_revenue, dim.first_order_date) == (0, Decimal("0.00"), None)
    clv = m.customer_lifetime_value().collect()[0]
    assert (clv.lifespan_years, clv.clv_segment) == (Decimal("1.00"), "Low Value")
    assert m.rfm_segmentation().count() == 0


def test_statuses_counted_case_sensitively(spark):
    m = models(spark, custs=[(1, "A", "B", "a@x", None, None)],
               ords=[(i, 1, "2024-01-01", s, None) for i, s in
                     enumerate(["completed", "pending", "Cancelled", "cancelled", None])])
    assert m.dim_customers().collect()[0].total_orders == 3


def test_product_sold_only_in_missing_order_has_zero_sales(spark):
    m = models(spark, prods=[(10, "p", "c", 10, 4)], its=[(1, 5, 10, 1, 10)])
    r = m.dim_products().collect()[0]
    assert (r.total_units_sold, r.total_revenue, r.times_ordered) == (0, Decimal("0.00"), 0)


def test_average_of_half_cent_rounds_up_exactly(spark):
    m = models(spark, custs=[(1, "A", "B", "a@x", None, None)], prods=[(10, "p", "c", 1, 0)],
               ords=[(1, 1, "2024-01-01", "completed", None), (2, 1, "2024-01-02", "completed", None)],
               its=[(1, 1, 10, 1, 1.00), (2, 2, 10, 1, 1.01)])
    assert m.dim_customers().collect()[0].avg_order_value == Decimal("1.01")


def test_empty_inputs_give_empty_outputs(spark):
    m = models(spark)
    for name in ["fct_orders", "dim_customers", "dim_products", "customer_lifetime_value", "rfm_segmentation"]:
        assert getattr(m, name)().count() == 0


def test_orders_of_a_product_are_counted_without_holding_all_lines(spark):
    m = models(spark, prods=[(10, "p", "c", 10, 4), (11, "q", "c", 10, 4)],
               ords=[(1, 1, "2024-02-01", "completed", None), (1, 1, "2024-02-01", "completed", None), (2, 1, "2024-02-01", "pending", None),
                     (3, 1, "2024-02-01", "cancelled", None)],
               its=[(1, 1, 10, 1, 10), (2, 1, 10, 2, 10), (3, 2, 10, 1, 10), (4, 3, 10, 1, 10), (5, 3, 11, 1, 10)])
    products = m.dim_products()
    assert not re.search(r"Aggregate\(keys=\[[^\]]*order_id", products._jdf.queryExecution().executedPlan().toString())
    assert {r.product_id: (r.total_units_sold, r.times_ordered) for r in products.collect()} == {10: (7, 2), 11: (0, 0)}
