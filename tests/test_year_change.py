import datetime as dt
from decimal import Decimal

from commerce_marts.plans.build import publish_model, revenue_change
from commerce_marts.sources.store import MartStore

FACTS = "customer_id long, status string, order_date date, order_total decimal(24,2)"


def test_revenue_change_is_stored_as_a_mart(spark, tmp_path):
    facts = spark.createDataFrame([
        (1, "completed", dt.date(2023, 5, 1), Decimal(10)), (1, "completed", dt.date(2023, 5, 1), Decimal(10)),
        (1, "pending", dt.date(2024, 12, 31), Decimal("5.50")), (1, "cancelled", dt.date(2024, 1, 1), Decimal(99)),
        (2, "returned", dt.date(2024, 1, 1), None), (3, "completed", dt.date(2022, 12, 31), Decimal(7)),
        (4, None, dt.date(2024, 1, 1), Decimal(7)), (None, "completed", dt.date(2024, 1, 1), Decimal(7)),
        (5, "completed", None, Decimal(7))], FACTS)
    store = MartStore(spark, str(tmp_path))
    publish_model(store, "change", lambda f: revenue_change(f, 2023, 2024), facts)
    got = sorted(map(tuple, store.read("marts", "change").collect()))
    assert got == [(1, Decimal("20.00"), Decimal("5.50"), Decimal("-14.50")), (2, Decimal(0), Decimal(0), Decimal(0))]
